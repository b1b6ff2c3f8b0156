"""Run the CLI with `python -m gavelworks`."""

import sys

from gavelworks.cli import main

if __name__ == "__main__":
    sys.exit(main())
