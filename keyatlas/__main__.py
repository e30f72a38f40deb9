"""Entry point for ``python -m keyatlas`` and ``spark-submit``."""

from keyatlas.cli import main

raise SystemExit(main())
