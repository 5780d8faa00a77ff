"""Granule files to the raster tables: interferogram layers cut into tiles, their axes, and attributes.

A manifest of ``(granule_id, path)`` rows is spread over tasks; each task opens its files and emits one row
per tile window (and one row per axis), so a granule's arrays never pass through the driver and no task holds
more than one dataset of one file. Files are opened with a small opener: NumPy ``.npz`` archives keyed by
dataset path, or HDF5 through h5py when it is installed (imported only when used, and untested here because
the library is absent from the test environment). Layers are widened to double, as the tile table stores them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Group holding the unwrapped interferogram layers and their axes; a polarisation adds one more level.
GUNW_GROUP = "/science/LSAR/GUNW/grids/frequencyA/unwrappedInterferogram"
# Dataset name of each layer, and of each axis, inside a group.
LAYER_DATASETS = {"phase": "unwrappedPhase", "coherence": "coherenceMagnitude"}
AXIS_DATASETS = {"x": "xCoordinates", "y": "yCoordinates"}
# Groups searched in every file: the two polarisations and the ungrouped layer.
POLARISATIONS = ("HH", "VV", "")

TILE_SCHEMA = (
    "granule_id string, layer string, pol string, row0 int, col0 int, height int, width int, values array<double>"
)
AXIS_SCHEMA = "granule_id string, pol string, axis string, start int, coords array<double>"
ATTR_SCHEMA = "granule_id string, source_file string, path string, raw array<binary>"


def dataset_path(pol: str, name: str) -> str:
    return f"{GUNW_GROUP}/{pol}/{name}" if pol else f"{GUNW_GROUP}/{name}"


# Datasets that are rasters or axes, not attributes.
GRID_DATASETS = {
    dataset_path(pol, name) for pol in POLARISATIONS for name in (*LAYER_DATASETS.values(), *AXIS_DATASETS.values())
}


def open_granule(path: str, kind: str):
    """A mapping from dataset path to array for one granule file."""
    if kind == "npz":
        return np.load(path, allow_pickle=False)
    if kind == "hdf5":
        import h5py

        return h5py.File(path, "r")
    raise ValueError(f"unknown granule file kind {kind!r}")


def _has(handle, name: str) -> bool:
    return name in handle.files if hasattr(handle, "files") else name in handle


def _tile_rows(granule_id: str, handle, tile: int) -> Iterator[dict]:
    for layer, name in LAYER_DATASETS.items():
        for pol in POLARISATIONS:
            ds = dataset_path(pol, name)
            if not _has(handle, ds):
                continue
            data = handle[ds]
            rows, cols = data.shape
            for r0 in range(0, rows, tile):
                for c0 in range(0, cols, tile):
                    block = np.asarray(data[r0:r0 + tile, c0:c0 + tile], dtype=np.float64)
                    yield {
                        "granule_id": granule_id, "layer": layer, "pol": pol, "row0": r0, "col0": c0,
                        "height": block.shape[0], "width": block.shape[1], "values": block.ravel().tolist(),
                    }


def _axis_rows(granule_id: str, handle) -> Iterator[dict]:
    for pol in POLARISATIONS:
        for axis, name in AXIS_DATASETS.items():
            ds = dataset_path(pol, name)
            if _has(handle, ds):
                coords = np.asarray(handle[ds], dtype=np.float64).ravel().tolist()
                yield {"granule_id": granule_id, "pol": pol, "axis": axis, "start": 0, "coords": coords}


def _element_bytes(v) -> bytes:
    """One stored element as bytes: text and bytes as stored, numbers as decimal text."""
    if isinstance(v, bytes):
        return v
    if isinstance(v, str):
        return v.encode("utf-8")
    if isinstance(v, (np.floating, float)):
        return repr(float(v)).encode("ascii")
    if isinstance(v, (np.integer, int)):
        return str(int(v)).encode("ascii")
    return str(v).encode("utf-8")


def _attribute_rows(granule_id: str, path: str, handle) -> Iterator[dict]:
    names = handle.files
    source_file = path.rsplit("/", 1)[-1]
    for name in names:
        if name in GRID_DATASETS:
            continue
        data = np.asarray(handle[name])
        if data.ndim > 1:
            continue
        yield {
            "granule_id": granule_id, "source_file": source_file, "path": name,
            "raw": [_element_bytes(v) for v in data.ravel().tolist()],
        }


def _spread(manifest: DataFrame) -> DataFrame:
    """One manifest row per task slot: files are hashed over the shuffle partitions."""
    return manifest.select("granule_id", "path").repartition(F.col("path"))


def read_granule_tiles(manifest: DataFrame, tile: int = 256, kind: str = "npz", batch_rows: int = 64) -> DataFrame:
    """Tiles of every layer found in the manifest's files, ``tile`` x ``tile`` (smaller at the edges)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for granule_id, path in zip(pdf["granule_id"], pdf["path"]):
                handle = open_granule(path, kind)
                out = []
                for row in _tile_rows(granule_id, handle, tile):
                    out.append(row)
                    if len(out) >= batch_rows:
                        yield pd.DataFrame(out)
                        out = []
                if out:
                    yield pd.DataFrame(out)

    return _spread(manifest).mapInPandas(run, TILE_SCHEMA)


def read_granule_axes(manifest: DataFrame, kind: str = "npz") -> DataFrame:
    """The x and y coordinate axes stored in each group of the manifest's files, one row per axis."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for granule_id, path in zip(pdf["granule_id"], pdf["path"]):
                rows.extend(_axis_rows(granule_id, open_granule(path, kind)))
            if rows:
                yield pd.DataFrame(rows)

    return _spread(manifest).mapInPandas(run, AXIS_SCHEMA)


def read_granule_attrs(manifest: DataFrame, kind: str = "npz") -> DataFrame:
    """Small datasets and attributes (keys written ``dataset@name``) of each file, one row per path.

    Every element is kept as bytes (text as stored, numbers as decimal text), as the attribute table holds
    them. Layers, their axes and other datasets of two or more dimensions are not attributes, whatever their
    size. Attributes are read from ``.npz`` files; the HDF5 opener serves tiles and axes only.
    """
    if kind != "npz":
        raise ValueError(f"attributes can be read from npz files only, not from {kind!r}")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for granule_id, path in zip(pdf["granule_id"], pdf["path"]):
                rows.extend(_attribute_rows(granule_id, path, open_granule(path, kind)))
            if rows:
                yield pd.DataFrame(rows)

    return _spread(manifest).mapInPandas(run, ATTR_SCHEMA)
