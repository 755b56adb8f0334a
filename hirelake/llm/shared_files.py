"""Binary files in the shared folder, opened by tasks on any executor.

Paths are URIs of any file system that Arrow knows (a mounted folder, HDFS, S3,
Google Cloud Storage); a path without a scheme is a mounted folder.
"""

from __future__ import annotations

from pyarrow import fs


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``uri`` and the path within it."""
    if "://" not in uri and uri.startswith("file:"):
        uri = uri.removeprefix("file:")
    if uri.startswith("file:///"):
        uri = uri.removeprefix("file://")
    return fs.FileSystem.from_uri(uri)


def list_files(uri: str, ending: str) -> list[str]:
    """Paths below a folder whose names end in ``ending``, in order, as URIs with the folder's scheme."""
    system, path = locate(uri)
    found = system.get_file_info(fs.FileSelector(path, recursive=False))
    return [f"{uri.rstrip('/')}/{x.base_name}" for x in sorted(found, key=lambda x: x.base_name)
            if x.base_name.endswith(ending)]
