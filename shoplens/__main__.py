"""``python -m shoplens``: see ``shoplens.cli``."""

import sys

from shoplens.cli import main

sys.exit(main())
