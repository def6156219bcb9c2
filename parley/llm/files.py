"""Files of a format of our own or of others, written and read by Spark tasks.

Every task attempt writes files under names that no other attempt uses. The
table of finished files counts, not what lies in the folder, so what a lost or
repeated attempt leaves behind is never read.
"""

from __future__ import annotations

import re
import uuid

from pyarrow import fs


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder that all executors share, by its address or local path."""
    folder = re.sub(r"^s3[an]:", "s3:", folder)
    folder = re.sub(r"^file:/(?!//)/?", "file:///", folder)
    return fs.FileSystem.from_uri(folder) if ":/" in folder else (fs.LocalFileSystem(), folder)


def new_name(ending: str) -> str:
    return f"{uuid.uuid4().hex}{ending}"
