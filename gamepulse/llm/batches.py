"""Arrow batches in parts."""


def in_parts(batches, rows: int):
    """Arrow batches cut into parts of a few rows, so that few texts are Python objects at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
