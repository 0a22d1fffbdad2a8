import math

import duckdb


def duckdb_views(data_dir: str, names: list[str]) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for n in names:
        con.execute(f"CREATE VIEW {n} AS SELECT * FROM read_parquet('{data_dir}/{n}.parquet')")
    return con


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) if not isinstance(v, float) else (1, f"{v:.6g}") for v in row)


def same_rows(left: list[tuple], right: list[tuple], rel: float = 1e-9, abs_: float = 1e-9) -> None:
    """Assert two row lists are equal as multisets, floats within tolerance."""
    assert len(left) == len(right), (len(left), len(right))
    a = sorted(left, key=_key)
    b = sorted(right, key=_key)
    for x, y in zip(a, b):
        assert len(x) == len(y)
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                if u is None or v is None:
                    assert u is None and v is None, (x, y)
                else:
                    assert math.isclose(u, v, rel_tol=rel, abs_tol=abs_), (x, y)
            else:
                assert u == v, (x, y)
