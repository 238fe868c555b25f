"""Pass many small results of a Python task to Spark in few, larger batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd


def gathered(parts: Iterable[tuple[object, dict[str, np.ndarray]]], key: str, rows: int = 100_000) -> Iterator[pd.DataFrame]:
    """Frames of about ``rows`` rows from (key value, columns) pairs; the value is repeated in column ``key``."""
    held, sizes, values, total = [], [], [], 0

    def frame() -> pd.DataFrame:
        columns = {name: np.concatenate([x[name] for x in held]) for name in held[0]}
        return pd.DataFrame({key: np.repeat(np.array(values), sizes), **columns})

    for value, columns in parts:
        size = len(next(iter(columns.values())))
        if size:
            held.append(columns)
            sizes.append(size)
            values.append(value)
            total += size
        if total >= rows:
            yield frame()
            held, sizes, values, total = [], [], [], 0
    if held:
        yield frame()
