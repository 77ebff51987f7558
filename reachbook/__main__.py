"""Entry point for ``python -m reachbook`` and for ``spark-submit``."""

from reachbook.cli import main

raise SystemExit(main())
