"""``python -m engagelake``: see :mod:`engagelake.cli`."""

import sys

from engagelake.cli import main

sys.exit(main())
