"""Where the tests find their tables."""

from __future__ import annotations

import os


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd table folders (required)."""
    return os.environ["TEST_DATA_DIR"]
