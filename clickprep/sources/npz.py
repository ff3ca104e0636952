"""Executor-side I/O for NumPy archives containing a feature matrix ``x`` and labels ``y``.

One hour's dense matrix can take a gigabyte, so it is written and read in batches of rows.
"""

import io
import sys
import uuid
import zipfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib import format as npy
from pyarrow.fs import FileSystem
from pyspark import cloudpickle

_BLOCK_ROWS = 4096

# Serialize this module with the task so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def write_archive(folder: str, rows: pa.Table, width: int) -> str:
    """Write rows of ``positions``, ``values`` and ``label`` to a new archive and return its name.

    Each task attempt writes its own file, so a failed or duplicate attempt cannot corrupt the
    output of another.
    """
    file_system, path = FileSystem.from_uri(folder)
    file_name = uuid.uuid4().hex
    with (
        file_system.open_output_stream(f"{path}/{file_name}") as sink,
        zipfile.ZipFile(sink, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as archive,
    ):
        with archive.open("x.npy", "w", force_zip64=True) as member:
            header = {
                "descr": "<f8",
                "fortran_order": False,
                "shape": (len(rows), width),
            }
            npy.write_array_header_1_0(member, header)
            for batch in rows.to_batches(_BLOCK_ROWS):
                member.write(_to_dense_matrix(batch, width).tobytes())
        with archive.open("y.npy", "w", force_zip64=True) as member:
            npy.write_array(
                member, rows["label"].to_numpy().astype(np.int64).reshape(-1, 1)
            )
    return file_name


def read_archives(files: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decode each file's ``content`` into rows of ``hour_key``, ``features`` and ``label``."""
    for batch in files:
        for hour_key, content in zip(batch["hour_key"], batch["content"]):
            with zipfile.ZipFile(io.BytesIO(content.as_buffer())) as archive:
                labels = npy.read_array(archive.open("y.npy")).ravel()
                member = archive.open("x.npy")
                npy.read_magic(member)
                (num_rows, width), _, dtype = npy.read_array_header_1_0(member)
                for start in range(0, num_rows, _BLOCK_ROWS):
                    batch_labels = labels[start : start + _BLOCK_ROWS]
                    values = np.frombuffer(
                        member.read(len(batch_labels) * width * dtype.itemsize), dtype
                    )
                    features = pa.ListArray.from_arrays(
                        np.arange(len(batch_labels) + 1) * width, values
                    )
                    hour_keys = pa.repeat(hour_key, len(batch_labels))
                    yield pa.record_batch(
                        {
                            "hour_key": hour_keys,
                            "features": features,
                            "label": batch_labels,
                        }
                    )


def _to_dense_matrix(batch: pa.RecordBatch, width: int) -> np.ndarray:
    matrix = np.zeros((len(batch), width), "<f8")
    column_indices = batch["positions"]
    row_indices = np.repeat(
        np.arange(len(batch)), pc.list_value_length(column_indices).to_numpy()
    )
    matrix[row_indices, column_indices.flatten().to_numpy()] = (
        batch["values"].flatten().to_numpy()
    )
    return matrix
