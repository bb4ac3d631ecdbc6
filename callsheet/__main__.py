"""CLI entry point for ``python -m callsheet`` and ``spark-submit``."""

from callsheet.cli import main

raise SystemExit(main())
