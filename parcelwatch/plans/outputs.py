"""Naming of the folders that jobs publish into."""

from __future__ import annotations

import hashlib
import os

from parcelwatch.config import ReportConfig


def run_key(tables_dir: str, cfg: ReportConfig | None = None) -> str:
    """A stable folder name for results computed from one input folder (and config).

    Results from different inputs never land in the same table, so an upsert
    or snapshot built from one folder is never merged with another's.
    """
    text = tables_dir.rstrip("/") if "://" in tables_dir else os.path.abspath(tables_dir)
    if cfg is not None:
        text += "|" + repr(cfg)
    return hashlib.sha1(text.encode()).hexdigest()[:16]
