"""Run a job with ``python -m linkscope``, or by passing this file to ``spark-submit``."""

from linkscope.cli import main

main()
