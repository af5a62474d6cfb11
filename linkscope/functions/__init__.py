"""Column expressions and a few Python helpers that run on executors."""
