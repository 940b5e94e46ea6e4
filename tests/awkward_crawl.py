"""Small synthetic crawl datasets in which almost every row is an edge case or malformed."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta, timezone
from itertools import pairwise

# IDs that the text formats can represent. The last two sort differently in UTF-8 and UTF-16.
TOKENS = [
    *'1 2 3 9 10 01 00 a A # null -1 1.0 x,y "q" it\'s $\\'.split(),
    "\N{BYTE ORDER MARK}b",
    "v\vt",
    "n\N{NO-BREAK SPACE}b",
    "l\N{LINE SEPARATOR}",
    "\N{LATIN SMALL LETTER E WITH ACUTE}",
    "e\N{COMBINING ACUTE ACCENT}",
    "z" * 300,
    "\N{FULLWIDTH TILDE}",
    "\N{GRINNING FACE}",
]
NODE_IDS = [*TOKENS, "", "1 ", "two words", "line\nbreak"]
DANGLING_NODE_IDS = ["end", "End"]
SENTINEL_IDS = ["0", None]
VALID_RANKS = "0.5 0.5 0.0375 +.25 2 3. 1e-3 4.1E-6 0.0 -0.0 -0.125 10.0".split()
INVALID_RANKS = "n/a 0,5 NaN Infinity 1e999 1d 0x1p3 . 3.1E 1_0".split()
HOSTS = [
    "big.example",
    "big.example",
    "Big.example",
    "b.example",
    "c.example",
    "0",
    "",
    None,
]
NEW_YEAR = datetime(2025, 1, 1, tzinfo=timezone.utc)
JULY = datetime(2025, 7, 1, tzinfo=timezone.utc)


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    return {
        "edge_lines": _make_line_rows(_make_edge_lines(rng), "edges"),
        "state_lines": _make_line_rows(_make_state_lines(rng), "state"),
        "link_edges": _make_link_edges(rng),
        "link_changes": _make_link_changes(rng),
        "node_urls": _make_node_urls(rng),
        "past_ranks": _make_past_ranks(rng),
        "node_reviews": _make_node_reviews(rng),
        "topic_nodes": _make_topic_nodes(rng),
    }


def make_long_path_tables() -> dict[str, list[tuple]]:
    """Build a long cycle linked to a long path, a path with a shortcut, and small cycles."""
    rng = random.Random(3)
    random_edges = [
        (f"t{rng.randrange(60)}", f"t{rng.randrange(60)}") for _ in range(80)
    ]
    connecting_edges = [
        ("r300", "r0"),
        ("r7", "c0"),
        ("s10", "s150"),
        ("s100", "c5"),
        ("t1", "r0"),
    ]
    return {
        "link_edges": path("r", 300)
        + path("c", 200)
        + path("s", 200)
        + random_edges
        + connecting_edges,
        "topic_nodes": [("trusted", root) for root in ("r20", "s0", "s99")],
    }


def path(prefix: str, length: int) -> list[tuple[str, str]]:
    return list(pairwise(f"{prefix}{i}" for i in range(length + 1)))


def _make_skewed_edge(rng: random.Random, node_ids: list) -> tuple:
    """Return a random edge, setting each endpoint to its hot key with probability 1/3."""
    src = "2" if rng.random() < 1 / 3 else rng.choice(node_ids)
    return src, (
        "1" if rng.random() < 1 / 3 else rng.choice([*node_ids, *DANGLING_NODE_IDS])
    )


def _format_line(rng: random.Random, tokens: list[str]) -> str:
    separator = rng.choice([" ", "\t", "  ", "\f", " \t"])
    return (
        rng.choice(["", "", " "])
        + separator.join(tokens)
        + rng.choice(["", "", " ", "\r"])
    )


def _make_line_rows(lines: list[str], file_prefix: str) -> list[tuple]:
    return [
        (f"{file_prefix}-{i // 25}.txt", i % 25 + 1, line)
        for i, line in enumerate(lines)
    ]


def _make_edge_lines(rng: random.Random) -> list[str]:
    special_lines = [
        "\N{BYTE ORDER MARK}b 1",
        "# from to",
        "",
        " \t",
        "lone",
        "0",
        "0 0",
    ]
    special_lines += ["0 orphan", "counted 0", "1 2 extra 0 more", "0 0 third"]
    return special_lines + [
        _format_line(rng, list(_make_skewed_edge(rng, [*TOKENS, "0"])))
        for _ in range(120)
    ]


def _make_state_lines(rng: random.Random) -> list[str]:
    targets = [*TOKENS, *DANGLING_NODE_IDS, "0", "1", "1", "1"]
    lines = ["", "\r", "lone", "0\t0.25 0 1", "twin\t0.5 1", "twin\t0.5 1", "stub\t0.5"]
    lines += [f"bad\t{rank} 1 unseen" for rank in INVALID_RANKS]
    lines.append(_format_line(rng, ["2", "0.75", *rng.choices(targets, k=60)]))
    for node in rng.choices(TOKENS, k=40):
        links = rng.choices(targets, k=rng.choice([0, 1, 2, 4, 8]))
        lines.append(_format_line(rng, [node, rng.choice(VALID_RANKS), *links]))
    return lines


def _make_link_edges(rng: random.Random) -> list[tuple]:
    weights = [1.0, 0.1, 7.5, 0.0, -2.0, None, float("nan"), float("inf")]
    # Timestamps at and just before month boundaries. Twenty months span more than one batch.
    month_starts = [
        NEW_YEAR.replace(year=2024 + n // 12, month=n % 12 + 1) for n in range(20)
    ]
    timestamps = [
        None,
        *month_starts,
        *(start - timedelta(microseconds=1) for start in month_starts),
    ]
    edges = [_make_skewed_edge(rng, [*NODE_IDS, *SENTINEL_IDS]) for _ in range(200)]
    edges += [
        ("counted", "0"),
        (None, "orphan"),
        (None, None),
        ("1", "trap"),
        ("trap", "trap"),
    ]
    edges += [("1", "c1"), ("c1", "c2"), ("c2", "c3"), ("i1", "i2"), ("i2", "i1")]
    rows = [(*edge, rng.choice(weights), rng.choice(timestamps)) for edge in edges]
    return [*rows, *rows[:10], ("weightless", "1", 0.0, NEW_YEAR)]


def _make_link_changes(rng: random.Random) -> list[tuple]:
    ops = ["add"] * 6 + ["remove"] * 3 + ["ADD", None]
    day = timedelta(hours=24)
    delays = [timedelta(0)] * 4 + [
        day,
        day + timedelta(microseconds=1),
        9 * day,
        -3 * day,
    ]
    rows = []
    for change_id in range(300):
        changed_at = JULY + timedelta(minutes=rng.choice([0, 0, 29, 31, 59, 60, 61]))
        edge = _make_skewed_edge(rng, [*NODE_IDS, *SENTINEL_IDS, "fresh", "fresher"])
        op, delay = rng.choice(ops), rng.choice(delays)
        rows.append((change_id, *edge, op, changed_at, changed_at + delay))
    return rows + rows[::15]


def _make_node_urls(rng: random.Random) -> list[tuple]:
    redirects = {
        "9": "10",
        "10": "01",
        "01": "00",
        "a": "A",
        "A": "a",
        "#": "#",
        "3": "0",
    }
    redirects |= {"-1": "3", "null": "unlisted", "1.0": "a", "end": "", "0": "1"}
    return [
        (
            node,
            f"https://example.test/{i}",
            rng.choice(HOSTS),
            redirects.get(node),
            fetched_at,
        )
        for i, node in enumerate([*NODE_IDS[:-2], *DANGLING_NODE_IDS, "0", "unlinked"])
        for fetched_at in [rng.choice([None, NEW_YEAR])]
    ]


def _make_past_ranks(rng: random.Random) -> list[tuple]:
    rows = [(date(2024, 6, 1), "alone", 1.0), (date(2024, 7, 1), "1", 1.0)]
    rows += [(date(2024, 8, 1), node, 0.0375) for node in NODE_IDS[:8]]
    for month in (9, 10, 11):
        for node in rng.sample([*NODE_IDS, "0", "gone"], 22):
            rows.append(
                (
                    date(2024, month, 1),
                    node,
                    rng.choice([0.0375, 0.5, rng.uniform(1, 9)]),
                )
            )
    return rows + rows[::9]


def _make_node_reviews(rng: random.Random) -> list[tuple]:
    verdicts = ["spam", "ok", "ok", "SPAM", "unsure", None]
    timestamps = [
        NEW_YEAR,
        NEW_YEAR,
        NEW_YEAR.replace(month=3),
        NEW_YEAR.replace(month=5, day=15),
    ]
    nodes = [*NODE_IDS, "0"]
    return [
        (i, rng.choice(nodes), rng.choice(verdicts), rng.choice(timestamps))
        for i in range(70)
    ]


def _make_topic_nodes(rng: random.Random) -> list[tuple]:
    rows = [
        ("trusted", node) for node in ("9", "10", "10", "0", None, "stale", "counted")
    ]
    rows += [("Trusted", "1"), ("", "end"), ("retired", "stale"), ("`odd`.name", "2")]
    return rows + [(f"topic {i % 18}", rng.choice(NODE_IDS)) for i in range(30)]
