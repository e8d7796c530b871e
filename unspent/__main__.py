"""Entry point for ``python -m unspent``."""

from unspent.cli import main

raise SystemExit(main())
