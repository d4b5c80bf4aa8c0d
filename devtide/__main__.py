"""CLI entry point. Run `python -m devtide`, or pass this file to spark-submit."""

import sys

from devtide.cli import main

sys.exit(main())
