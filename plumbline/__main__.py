"""Entry point for ``python -m plumbline`` and ``spark-submit``."""

import sys

from plumbline.cli import main

main(sys.argv[1:])
