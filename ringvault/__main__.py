"""Entry point for ``python -m ringvault`` and for ``spark-submit``."""

import sys

from ringvault.cli import main

sys.exit(main())
