"""``python -m plumbline.llm``: run a corpus query from the command line."""

import sys

from plumbline.cli import run_command
from plumbline.llm import queries

if __name__ == "__main__":
    run_command(
        sys.argv[1:], {name: getattr(queries, name) for name in queries.__all__}
    )
