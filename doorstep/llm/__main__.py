"""Command-line entry point for the corpus jobs: ``python -m doorstep.llm``."""

import sys

from doorstep.cli import main

sys.exit(main(packages=["llm"]))
