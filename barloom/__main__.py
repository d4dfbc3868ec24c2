"""CLI entry point. Run ``python -m barloom`` or pass this file to spark-submit."""

import sys

from barloom.cli import main

sys.exit(main())
