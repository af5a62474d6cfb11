"""Run a corpus job with ``python -m linkscope.llm``, or by passing this file to ``spark-submit``."""

from linkscope.cli import build_parser, main
from linkscope.llm.jobs import JOBS

main(parser=build_parser(JOBS, "linkscope.llm"))
