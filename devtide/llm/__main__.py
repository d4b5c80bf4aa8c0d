"""CLI entry point. Run with `python -m devtide.llm COMMAND ...` or through spark-submit."""

import sys

from devtide.cli import main
from devtide.llm.commands import COMMANDS

if __name__ == "__main__":
    sys.exit(main(commands=COMMANDS))
