"""Generate a small test dataset. All titles, artists and deliberately corrupted values are synthetic."""

import csv
import io
import random
from datetime import UTC, datetime, timedelta
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from segue.sources.schemas import HYPERPARAMS, TABLES, TRACK

NAN, INF = float("nan"), float("inf")
GENRES, TRACKS, HOT_PLAYLIST = 4, 72, 7

_FEATURES = [name for name, dtype in TRACK.items() if dtype == "double"]
_EDGE_CASE_NAMES = [None, "", "None", 'Say "Hi", 2\r\n\nlines', "a b　c​d", "é é 😀 \\"]
_EDGE_CASE_ARTISTS = [
    None,
    "[]",
    "['cut",
    "bare",
    "['Two Words', \"D'Oru\", 'Sel, [Von]',]",
    r"['a\xa0b', '\\n', '\q', '']",
]


def uri(number: int) -> str:
    return f"track:{number}"


def write_data_folder(folder: Path, **overrides: list[tuple]) -> str:
    """Write all input tables as Parquet, replacing the default rows of any table in `overrides`."""
    rng = random.Random(1)
    tracks = _make_tracks(rng, range(TRACKS))
    memberships = _make_memberships(rng, range(1, 49), TRACKS)
    tables = {
        "tracks": [(row_id, *track) for row_id, track in enumerate(tracks)][::-1],
        "memberships": memberships,
        "track_files": _files(rng, list(TRACK), _make_tracks(rng, range(20, 100))),
        "membership_files": _files(
            rng, TABLES["memberships"], _make_memberships(rng, range(40, 88), 100)
        ),
        "word_vectors": _make_word_vectors(rng),
        "candidate_scores": _scores(rng),
        "recommend_requests": _make_requests(rng),
        "tuning_configs": _make_configs(),
        "tuning_trials": _make_trials(rng),
    }
    for name, rows in (tables | overrides).items():
        schema = pa.schema(
            {column: _arrow_type(dtype) for column, dtype in TABLES[name].items()}
        )
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, folder / f"{name}.parquet", write_statistics=False)
    return str(folder)


def _arrow_type(dtype: str) -> pa.DataType:
    if dtype.startswith("struct"):
        return pa.struct(
            {name: _arrow_type(field_type) for name, field_type in HYPERPARAMS.items()}
        )
    return {
        "int": pa.int32(),
        "bigint": pa.int64(),
        "double": pa.float64(),
        "string": pa.string(),
        "timestamp": pa.timestamp("us", "UTC"),
        "array<float>": pa.list_(pa.float32()),
    }[dtype]


def _make_tracks(rng: random.Random, numbers: range) -> list[tuple]:
    def make_track(number, track_uri):
        genre = number % GENRES
        name = " ".join(f"g{genre}w{rng.randrange(6)}" for _ in range(3))
        artists = f"['Artist{genre}{rng.randrange(2)}']"
        return (
            track_uri,
            rng.choice([f"id{number}"] * 12 + ["shared", None]),
            _EDGE_CASE_NAMES[number // 9 % 6] if number % 9 == 0 else name,
            _EDGE_CASE_ARTISTS[number // 7 % 6] if number % 7 == 0 else artists,
            rng.choice([f"Album {genre}", None]),
            rng.choice([f"200{genre}", f"200{genre}-01-01", None]),
            *[
                rng.choice([0.1, 0.4, 0.55, 0.7, 0.9, -1.0, 120.0, NAN, None])
                for _ in _FEATURES
            ],
        )

    rows = [make_track(number, uri(number)) for number in numbers]
    duplicate_content_rows = [
        (track_uri, *rows[1][1:]) for track_uri in ("Twin", "twin", "twin ", "～", "😀")
    ]
    out_of_vocab_row = (
        "silent",
        "x",
        "unheard",
        "[]",
        None,
        "0000",
        *[0.1] * len(_FEATURES),
    )
    duplicate_key_rows = [make_track(number, uri(number)) for number in numbers[:5]] + [
        make_track(1, None)
    ] * 2
    return [*rows, *duplicate_content_rows, out_of_vocab_row, *duplicate_key_rows]


def _make_memberships(
    rng: random.Random, playlist_ids: range, n_tracks: int
) -> list[tuple]:
    rows = []
    for playlist_id in playlist_ids:
        size = (
            [1, 9, 10, 30][playlist_id % 4]
            if playlist_id % 5 == 0
            else rng.choice([50, 64, 101])
        )
        weights = [
            8 if number % GENRES == playlist_id % GENRES else 1
            for number in range(n_tracks)
        ]
        rows += [
            (playlist_id, uri(number))
            for number in rng.choices(range(n_tracks), weights, k=size)
        ]
    rows += [(HOT_PLAYLIST, uri(21))] * 900 + [
        (HOT_PLAYLIST, None),
        (HOT_PLAYLIST, "Twin"),
    ]
    rows += [
        (None, uri(22)),
        (None, None),
        (playlist_ids[1], "TRACK:22"),
        (playlist_ids[1], None),
    ]
    rows += [(2**40, "unknown")] * 55 + [(-3, "silent")] * 12 + [(-4, None)] * 10
    all_uris = [
        *map(uri, range(n_tracks)),
        "Twin",
        "twin",
        "twin ",
        "～",
        "😀",
        "silent",
    ]
    rows += [(-1, track_uri) for track_uri in all_uris] + [
        (-2, track_uri) for track_uri in all_uris[:-3]
    ]
    rng.shuffle(rows)
    return rows


def _files(rng: random.Random, columns, records: list[tuple]) -> list[tuple]:
    """Build four CSV files with varied column order, quoting and line endings, plus a header-only file."""
    files = [(50, "empty.csv", ",".join(columns))]
    for file_id in range(4):
        header = rng.sample([*columns, "extra"], len(columns) + 1)
        header = [name for name in header if (file_id, name) != (1, "valence")]
        buffer = io.StringIO()
        line_ending = ["\n", "\r\n"][file_id % 2]
        quoting = csv.QUOTE_ALL if file_id == 2 else csv.QUOTE_MINIMAL
        writer = csv.writer(buffer, lineterminator=line_ending, quoting=quoting)
        record_dicts = [dict(zip(columns, record)) for record in records[file_id::4]]
        rows = [[record.get(name) for name in header] for record in record_dicts]
        rows += [[], header, ["short"], [*rows[0], "long"], ["12.5"] * len(header)]
        rng.shuffle(rows)
        writer.writerows([header, *rows])
        content = buffer.getvalue().removesuffix(line_ending if file_id == 3 else "")
        files.append((11 - file_id, "same-name.csv", content))
    return files


def _make_word_vectors(rng: random.Random) -> list[tuple]:
    tokens = [f"g{genre}w{word}" for genre in range(GENRES) for word in range(5)]
    tokens += [f"{level}_{name}" for level in ("medium", "high") for name in _FEATURES]
    tokens += [
        "Artist00",
        "Artist11",
        "Two",
        "D'Oru",
        "high_name",
        "2001",
        "é",
        "unused",
    ]
    return [(token, [rng.gauss(0, 1) for _ in range(50)]) for token in tokens]


def _scores(rng: random.Random) -> list[tuple]:
    def sample_rating():
        return rng.choice(
            [rng.random()] * 8 + [0.5, 0.5, 1500.0, -2.0, None, NAN, INF, -INF]
        )

    group_keys = [
        *product([1, 2, 3, 5, 20, 999], ["content", "collaborative"]),
        (4, "content"),
    ]
    group_keys += [(HOT_PLAYLIST, "content")] * 20 + [(2, "Content"), (998, "other")]
    uris = [*map(uri, range(TRACKS))] * 3 + [*map(uri, range(100, 200)), None]
    return [
        (playlist_id, rng.choice(uris), model, sample_rating())
        for playlist_id, model in group_keys
        for _ in range(40)
    ]


def _make_requests(rng: random.Random) -> list[tuple]:
    start = datetime(2025, 3, 1, tzinfo=UTC)
    rows = [
        (
            request_id,
            rng.choice(
                [*range(1, 22), *[HOT_PLAYLIST] * 12, -1, -2, -3, 2**40, 999, None]
            ),
            rng.choice(
                ["content", "collaborative", "hybrid", None] * 3 + ["Hybrid", "popular"]
            ),
            rng.choice([None, 0, 1, 5, 5, 130, 500, -1]),
            rng.choice([None, None, 0.0, 0.2, 0.5, 1.0, 1.5, NAN]),
            start + timedelta(hours=rng.randrange(40)),
        )
        for request_id in range(160)
    ]
    return rows + rows[:12]


def _make_configs() -> list[tuple]:
    grid = [("collaborative", {"k": k}) for k in (5, 20)]
    for values in product((50, 100), (5, 15), (10, 30), (0, 1)):
        grid.append(
            (
                "content",
                dict(zip(["vector_size", "window_size", "epochs", "sg"], values)),
            )
        )
    grid += [
        ("hybrid", {"k": 5, "content_weight": 0.1 + 0.2}),
        ("content", {}),
        (None, {"k": 1}),
    ]
    return [(config_id, *config) for config_id, config in enumerate(grid, 1)]


def _make_trials(rng: random.Random) -> list[tuple]:
    rows = [
        (
            *key,
            0.5 if key[1] <= 2 else rng.choice([rng.random()] * 6 + [None, NAN, INF]),
        )
        for key in product((1, 2), range(1, 23), (0, 1), range(3))
        if rng.random() < 0.8
    ]
    return rows + rows[::7]
