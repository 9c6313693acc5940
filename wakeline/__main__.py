"""CLI entry point: run `python -m wakeline`, or pass this file to `spark-submit`."""

from wakeline.cli import main

raise SystemExit(main())
