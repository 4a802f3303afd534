"""Synthetic CDC log generator and a reference implementation that applies the changes sequentially."""

import random

ROW_SCHEMA = "id long, a long, b string"
CHANGE_SCHEMA = f"time int, turn int, op string, {ROW_SCHEMA}"


def generate_random_changes(count: int) -> list[tuple]:
    """Generate shuffled changes with tied timestamps, duplicates, null keys, unknown operations and one hot key."""
    rng = random.Random(count)
    changes = [
        (
            rng.randrange(30),
            seq,
            rng.choice(["insert", "update", "update", "delete", "UPDATE"]),
            rng.choice([3, rng.randrange(40), rng.choice([None, *range(40)])]),
            rng.choice([None, seq]),
            rng.choice([None, "", f"text {seq}"]),
        )
        for seq in range(count)
    ]
    return rng.sample(changes + changes[::10], len(changes + changes[::10]))


def replay_changes(initial_rows: list[tuple], changes: list[tuple]) -> list[tuple]:
    rows = {key: values for key, *values in initial_rows}
    for _, _, operation, key, *values in sorted(changes, key=lambda change: change[:2]):
        if operation == "insert" and key is not None:
            rows[key] = values
        elif operation == "update" and key in rows:
            rows[key] = [
                old if new is None else new for old, new in zip(rows[key], values)
            ]
        elif operation == "delete":
            rows.pop(key, None)
    return [(key, *values) for key, values in rows.items()]
