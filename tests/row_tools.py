"""Comparable rows for tests."""


def norm(v):
    import math
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(result):
    return sorted((tuple(norm(x) for x in r) for r in result), key=repr)
