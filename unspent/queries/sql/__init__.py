"""Reference implementations of each query in plain DuckDB SQL over the raw tables.

The statements are deliberately simple and not optimised for scale, so the tests that compare
them with the Spark queries give an independent check of the optimised implementations.
"""

from pathlib import Path
from string import Template

_FOLDER = Path(__file__).parent


def load_statements() -> dict[str, str]:
    """Load SQL statements keyed by query name, substituting ``shared/name.sql`` for ``$name``."""
    shared_sql = {
        path.stem: path.read_text().strip() for path in _FOLDER.glob("shared/*.sql")
    }
    return {
        path.stem: Template(path.read_text()).substitute(shared_sql)
        for path in sorted(_FOLDER.glob("*.sql"))
    }
