"""The changes of a warehouse, in order, one small file each.

A change becomes visible when its file appears, and not before.  Two writers can't
both write the same number: the later one is told so, looks at what the other
changed, and tries the next number.  The folder needs a file system that renames
without overwriting, as HDFS does.
"""

from __future__ import annotations

import json
import threading
import uuid
from dataclasses import asdict, dataclass, replace

from pyspark.sql import SparkSession

_ONE_AT_A_TIME = threading.Lock()  # local disks check and rename in two steps


@dataclass(frozen=True)
class State:
    """What readers of a warehouse see after change ``number``: the tables below
    ``folder``, with the rows of ``loads`` and those the warehouse began with."""

    number: int = 0
    folder: str = ""
    loads: tuple[str, ...] = ()

    def with_loads(self, names: list[str]) -> State:
        """The next state, in which ``names`` are loaded too."""
        return replace(self, number=self.number + 1,
                       loads=(*self.loads, *(n for n in dict.fromkeys(names) if n not in self.loads)))

    def moved(self, folder: str) -> State:
        """The next state, with the same loads in the tables below ``folder``."""
        return replace(self, number=self.number + 1, folder=folder)


class CommitLog:
    """The numbered states kept in one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self._jvm = spark.sparkContext._jvm
        self._new_array = spark.sparkContext._gateway.new_array
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._folder = self._jvm.org.apache.hadoop.fs.Path(folder)
        self._files = self._folder.getFileSystem(self._conf)

    def _path(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(self._folder, name)

    def latest(self) -> State | None:
        """The state after the last change; None if there has been none."""
        if not self._files.exists(self._folder):
            return None
        names = [f.getPath().getName() for f in self._files.listStatus(self._folder)]
        numbers = [int(n) for n in names if n.isdigit()]
        if not numbers:
            return None
        stream = self._files.open(self._path(f"{max(numbers):012d}"))
        try:
            found = json.loads(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()
        return State(found["number"], found["folder"], tuple(found["loads"]))

    def add(self, state: State) -> bool:
        """Make ``state`` the latest one; False if another change has its number."""
        draft = self._path(f".draft-{uuid.uuid4().hex}")
        stream = self._files.create(draft, False)
        stream.write(json.dumps(asdict(state)).encode())
        stream.close()
        target = self._path(f"{state.number:012d}")
        context = self._jvm.org.apache.hadoop.fs.FileContext.getFileContext(self._folder.toUri(), self._conf)
        keep_others = self._new_array(self._jvm.org.apache.hadoop.fs.Options.Rename, 0)
        with _ONE_AT_A_TIME:
            try:
                context.rename(draft, target, keep_others)
            except Exception:
                if not self._files.exists(target):
                    raise
                self._files.delete(draft, False)
                return False
        return True
