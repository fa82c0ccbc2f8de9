"""Entry point for `python -m gridloom` and for `spark-submit`."""

import logging
import sys

from gridloom.cli import main

if __name__ == "__main__":
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("gridloom").setLevel(logging.INFO)
    sys.exit(main())
