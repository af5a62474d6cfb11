"""Iteration limit for connected components algorithms."""

MAX_ITERATIONS = 100


class NotConvergedError(RuntimeError):
    """Raised when a connected components run reaches its iteration limit. Partial labels are never returned."""

    def __init__(self, max_iterations: int):
        super().__init__(
            f"the components are not final after {max_iterations} iterations"
        )
