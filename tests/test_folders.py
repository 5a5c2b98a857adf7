"""Listing a folder of files, with names and sizes that readers of content stumble over."""

from __future__ import annotations

from borehole.operators import las


def test_empty_folder(spark, tmp_path):
    assert las.folder_inventory(spark, str(tmp_path)).count() == 0
