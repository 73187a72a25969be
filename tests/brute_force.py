"""Brute-force, single-machine reference implementations that compute expected query results.

Independent of the library's logic: CSV is parsed with `csv`, artist lists with `ast`, and
every playlist is scored against every track using dense matrices.
"""

import ast
import csv
import hashlib
import io
import math
import re
import warnings
from collections import Counter, defaultdict
from functools import cached_property
from operator import itemgetter
from statistics import fmean

import numpy as np
import pyarrow.parquet as pq

from segue.operators.tokens import DEFAULT_ATTRIBUTES
from segue.sources.schemas import AUDIO_FEATURES, TRACK

MODELS = ("collaborative", "content", "hybrid")


def parse_artist_list(literal):
    try:
        with warnings.catch_warnings(action="ignore"):
            names = ast.literal_eval(literal.strip())
    except (AttributeError, SyntaxError, ValueError):
        return None
    return names if isinstance(names, list) else None


def tokens(track, attributes=DEFAULT_ATTRIBUTES):
    result = []
    for name in attributes:
        match name, track[name]:
            case "artists", literal:
                result += parse_artist_list(literal) or []
            case _, str(text):
                result += text.split()
            case _, float(value) if value <= 0.7:
                result.append(f"low_{name}" if value <= 0.4 else f"medium_{name}")
            case _:
                result.append(f"high_{name}")
    return result


def embed(track, word_vectors, attributes=DEFAULT_ATTRIBUTES):
    vectors = [
        word_vectors[token]
        for token in tokens(track, attributes)
        if token in word_vectors
    ]
    return np.mean(vectors or [0 * next(iter(word_vectors.values()))], axis=0)


def deduplicate_by_uri(tracks):
    return {t["track_uri"]: t for t in reversed(tracks) if t["track_uri"] is not None}


def group_by_playlist(rows):
    playlists = defaultdict(list)
    for row in rows:
        if row["playlist_id"] is not None:
            playlists[row["playlist_id"]].append(row["track_uri"])
    return dict(playlists)


def filter_min_tracks(playlists, min_tracks):
    return {
        playlist: uris
        for playlist, uris in playlists.items()
        if len(uris) >= min_tracks
    }


def shuffle(playlist, uris, salt):
    counts = Counter(uri for uri in uris if uri is not None)
    hashed_uris = [
        (
            hashlib.md5(
                f"42:{salt}:{playlist}:{uri}:{occurrence + 1}".encode()
            ).hexdigest(),
            uri,
        )
        for uri, count in counts.items()
        for occurrence in range(count)
    ]
    return [uri for _, uri in sorted(hashed_uris)]


def holdout(playlists, test_divisor):
    train, test = {}, {}
    for playlist, uris in playlists.items():
        if shuffled := shuffle(playlist, uris, "holdout"):
            test_size = (
                math.ceil(len(shuffled) / test_divisor) if len(shuffled) > 1 else 0
            )
            test[playlist], train[playlist] = shuffled[:test_size], shuffled[test_size:]
    return train, filter_min_tracks(test, 1)


def two_fold_split(playlists):
    folds = [{}, {}]
    for playlist, uris in holdout(playlists, 5)[0].items():
        shuffled = shuffle(playlist, uris, "kfold")
        midpoint = math.ceil(len(shuffled) / 2)
        for fold, fold_uris in zip(
            folds, [set(shuffled[:midpoint]), set(shuffled[midpoint:])]
        ):
            fold[playlist] = [uri for uri in uris if uri in fold_uris]
    return [(folds[1], folds[0]), (folds[0], folds[1])]


def softmax(scores):
    exponentials = np.exp(scores - scores.max(initial=-np.inf))
    return exponentials / exponentials.sum()


def read_csv(text):
    """Parse CSV text into one dict per record, or None where the field count is wrong."""
    header, *records = [row for row in csv.reader(io.StringIO(text, newline="")) if row]
    return [
        dict(zip(header, row)) if len(row) == len(header) else None for row in records
    ]


class Models:
    """Dense-matrix implementations of the content and collaborative models for a catalog."""

    def __init__(
        self, catalog, playlists, word_vectors=None, attributes=DEFAULT_ATTRIBUTES
    ):
        self.uris = sorted(catalog)
        self.playlists = playlists
        self.column = {uri: index for index, uri in enumerate(self.uris)}
        if word_vectors:
            tracks = map(catalog.get, self.uris)
            self.vectors = np.array(
                [embed(track, word_vectors, attributes) for track in tracks]
            )
            self.lengths = np.linalg.norm(self.vectors, axis=1)

    def counts(self, uris):
        indices = [self.column[uri] for uri in uris if uri in self.column]
        return np.bincount(np.array(indices, int), minlength=len(self.uris))

    @cached_property
    def matrix(self):
        return np.array([self.counts(uris) for uris in self.playlists.values()], float)

    @cached_property
    def svd(self):
        _, sigma, vt = np.linalg.svd(self.matrix, full_matrices=False)
        dominant_loadings = vt[range(len(vt)), np.abs(vt).round(9).argmax(axis=1)]
        return sigma, (vt * np.sign(dominant_loadings)[:, None]).T

    def scores(self, uris, model, weight=0.8, rank=20):
        """Return arrays of catalog track scores by score name, with the sort key under `order`."""
        counts, result = self.counts(uris), {}
        if model != "collaborative":
            centroid = counts @ self.vectors / counts.sum()
            norms = self.lengths * np.linalg.norm(centroid)
            result["cosine"] = self.vectors @ centroid / np.where(norms > 0, norms, 1)
            result["content"] = np.zeros(len(counts))
            result["content"][counts == 0] = softmax(result["cosine"][counts == 0])
            result["order"] = result["cosine"].round(9)
        if model != "content":
            factors = self.svd[1][:, :rank]
            result["raw"] = counts @ factors @ factors.T
            result["collaborative"] = softmax(result["raw"])
            result["order"] = result["raw"].round(9)
        if model == "hybrid":
            result["hybrid"] = (
                weight * result["content"] + (1 - weight) * result["collaborative"]
            )
            result["order"] = np.array(
                [float(f"{score:.9e}") for score in result["hybrid"]]
            )
        return result | {"held": counts > 0}

    def ranking(self, uris, model, top_k, keep_held=False, **settings):
        """Return a dict of `rank`, `track_uri` and scores for each of the top-k tracks."""
        if not self.counts(uris).any():
            return []
        scores = self.scores(uris, model, **settings)
        order = np.argsort(-scores["order"], kind="stable")
        order = order[keep_held | ~scores["held"][order]][
            : None if top_k < 0 else top_k
        ]
        return [
            {"rank": rank, "track_uri": self.uris[i]}
            | {k: v[i].item() for k, v in scores.items()}
            for rank, i in enumerate(order, 1)
        ]

    def accuracy(self, test, model, **settings):
        def playlist_accuracy(playlist, held_out):
            ranked = self.ranking(
                self.playlists[playlist], model, len(held_out), **settings
            )
            return len({row["track_uri"] for row in ranked} & set(held_out)) / len(
                held_out
            )

        return fmean(playlist_accuracy(*item) for item in test.items())


def recommendation_rows(
    models, playlists, model, columns, catalog, top_k=10, **options
):
    """Return (playlist, rank, URI, ...) rows with the given score or catalog `columns`."""
    rows = []
    for playlist, uris in playlists.items():
        for row in models.ranking(uris, model, top_k, **options):
            values = catalog[row["track_uri"]] | row
            rows.append(
                (playlist, *[values[name] for name in ["rank", "track_uri", *columns]])
            )
    return rows


def flag_best(results):
    accuracies = [
        round(accuracy, 9) if accuracy is not None else -1 for _, accuracy in results
    ]
    best_index = accuracies.index(max(accuracies)) if max(accuracies) >= 0 else None
    return [(*result, index == best_index) for index, result in enumerate(results)]


class BruteForce:
    """Expected results for a data directory, with one method per query not expressible in SQL."""

    def __init__(self, data_dir):
        self.table = lambda name: pq.read_table(
            f"{data_dir}/{name}.parquet"
        ).to_pylist()
        self.tracks = sorted(self.table("tracks"), key=lambda track: track["row_id"])
        self.catalog = deduplicate_by_uri(self.tracks)
        self.playlists = group_by_playlist(self.table("memberships"))
        self.served = filter_min_tracks(self.playlists, 10)
        vector_rows = self.table("word_vectors")
        self.word_vectors = {
            row["token"]: np.array(row["embedding"]) for row in vector_rows
        }
        self.models = Models(self.catalog, self.served, self.word_vectors)

    def _files(self, table):
        return sorted(
            (file["file_id"], read_csv(file["csv_text"])) for file in self.table(table)
        )

    def scan_memberships(self):
        return [
            (file_id, int(record["playlist_id"]), record.get("track_uri") or None)
            for file_id, records in self._files("membership_files")
            for record in filter(None, records)
            if re.fullmatch("[+-]?[0-9]+", record.get("playlist_id", ""))
            and -(2**63) <= int(record["playlist_id"]) < 2**63
        ]

    def scan_tracks(self):
        def cast(value, dtype):
            if dtype == "string":
                return value or None
            is_number = re.fullmatch(
                r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", value, re.ASCII
            )
            return float(value) if is_number else None

        return [
            (
                file_id,
                row_num,
                *[cast(record.get(col, ""), dtype) for col, dtype in TRACK.items()],
            )
            for file_id, records in self._files("track_files")
            for row_num, record in enumerate(filter(None, records), 1)
        ]

    @cached_property
    def delivered_catalog(self):
        return deduplicate_by_uri(
            [dict(zip(TRACK, row[2:])) for row in self.scan_tracks()]
        )

    @cached_property
    def delivered_playlists(self):
        records = self.scan_memberships()
        return group_by_playlist(
            {"playlist_id": p, "track_uri": uri} for _, p, uri in records
        )

    def stream_membership_files(self):
        accepted = defaultdict(list)
        for file_id, playlist, _ in self.scan_memberships():
            accepted[file_id].append(playlist)
        return [
            (
                file,
                len(accepted[file]),
                len(rows) - len(accepted[file]),
                len(set(accepted[file])),
            )
            for file, rows in self._files("membership_files")
            if rows
        ]

    def validate_inputs(self):
        pairs = [
            (row["playlist_id"], row["track_uri"]) for row in self.table("memberships")
        ]
        non_null_pairs = [pair for pair in pairs if None not in pair]
        keys = {(track["id"], track["track_uri"]) for track in self.tracks}
        uri_count_by_id = Counter(key[0] for key in keys if None not in key)
        membership_failures = {
            "null_playlist_id": sum(playlist is None for playlist, _ in pairs),
            "null_track_uri": sum(uri is None for _, uri in pairs),
            "uncatalogued_track": sum(
                u is not None and u not in self.catalog for _, u in pairs
            ),
            "repeated_pair": len(non_null_pairs) - len(set(non_null_pairs)),
        }
        track_checks = {
            "null_track_uri": lambda t: t["track_uri"] is None,
            "repeated_track_uri": lambda t: self.catalog.get(t["track_uri"], t)
            is not t,
            "null_id": lambda t: t["id"] is None,
            "shared_id": lambda t: uri_count_by_id[t["id"]] > 1,
            "bad_artists": lambda t: parse_artist_list(t["artists"]) is None,
            "missing_text": lambda t: None in (t["name"], t["release_date"]),
            "missing_feature": lambda t: any(
                t[n] is None or t[n] != t[n] for n in AUDIO_FEATURES
            ),
        }
        return [
            ("memberships", name, n, len(pairs))
            for name, n in membership_failures.items()
        ] + [
            ("tracks", name, sum(map(is_invalid, self.tracks)), len(self.tracks))
            for name, is_invalid in track_checks.items()
        ]

    def _merged_catalog(self):
        actions = {
            (True, True): "updated",
            (True, False): "kept",
            (False, True): "inserted",
        }
        for uri, track in (self.catalog | self.delivered_catalog).items():
            yield track, actions[uri in self.catalog, uri in self.delivered_catalog]

    def merge_catalog_delivery(self):
        return [
            (*map(track.get, TRACK), action) for track, action in self._merged_catalog()
        ]

    def refresh_track_embeddings(self):
        return [
            (track["track_uri"], dim, value, action)
            for track, action in self._merged_catalog()
            for dim, value in enumerate(embed(track, self.word_vectors).tolist())
        ]

    def merge_membership_delivery(self):
        existing, added = (
            Counter(
                (p, uri)
                for p, uris in playlists.items()
                for uri in uris
                if uri is not None
            )
            for playlists in (self.playlists, self.delivered_playlists)
        )
        return [
            (*pair, total, added[pair]) for pair, total in (existing + added).items()
        ]

    def truncated_svd(self):
        sigma, factors = self.models.svd
        return [
            (uri, i + 1, sigma[i], loadings[i])
            for uri, loadings in zip(self.models.uris, factors)
            for i in range(20)
        ]

    def playlist_factors(self):
        projections = self.models.matrix @ self.models.svd[1]
        return [
            (p, i + 1, row[i])
            for p, row in zip(self.served, projections)
            for i in range(20)
        ]

    def predicted_ratings(self):
        requests = self.table("recommend_requests")
        requested = {
            request["playlist_id"]
            for request in requests
            if (request["top_k"] or 0) < 0
        }
        rows = []
        for playlist in requested & set(self.served):
            scores = self.models.scores(self.served[playlist], "collaborative")
            columns = [
                scores[name].tolist() for name in ("raw", "collaborative", "held")
            ]
            rows += [(playlist, *row) for row in zip(self.models.uris, *columns)]
        return rows

    def reconstruction_error_by_rank(self):
        matrix, (sigma, factors) = self.models.matrix, self.models.svd
        rows = []
        for k in [k for k in (5, 20, 50, 100) if k < min(matrix.shape)]:
            residual = matrix - matrix @ factors[:, :k] @ factors[:, :k].T
            energy_ratio = np.sum(sigma[:k] ** 2) / np.sum(matrix**2)
            rows.append((k, sigma[k - 1], energy_ratio, np.sqrt(np.mean(residual**2))))
        return rows

    def recommend_collaborative(self):
        columns = ["name", "artists", "collaborative"]
        return recommendation_rows(
            self.models, self.served, "collaborative", columns, self.catalog
        )

    def recommend_hybrid(self):
        columns = ["name", "artists", "content", "collaborative", "hybrid"]
        return recommendation_rows(
            self.models, self.served, "hybrid", columns, self.catalog
        )

    def fold_in_new_playlists(self):
        new = {
            p: uris
            for p, uris in self.delivered_playlists.items()
            if p not in self.playlists
        }
        return recommendation_rows(
            self.models, new, "collaborative", ["collaborative"], self.catalog
        )

    def reuse_content_model(self):
        playlists = filter_min_tracks(self.delivered_playlists, 10)
        return recommendation_rows(
            self.models, playlists, "content", ["content"], self.catalog
        )

    def track_exposure(self):
        playlist_counts = Counter(
            uri for uris in self.served.values() for uri in set(uris)
        )
        exposures = [
            Counter(
                row[2]
                for row in recommendation_rows(
                    self.models, self.served, model, [], self.catalog
                )
            )
            for model in ("content", "collaborative", "hybrid")
        ]
        return [
            (uri, playlist_counts[uri], *[c[uri] for c in exposures])
            for uri in self.catalog
        ]

    def recommend_from_saved_model(self):
        requested = {
            request["playlist_id"] for request in self.table("recommend_requests")
        }
        rows = [
            (playlist, uri, "suggested", 0, rank, *rest)
            for playlist, rank, uri, *rest in self.recommend_hybrid()
            if playlist in requested and rank <= 5
        ]
        return rows + [
            (
                playlist,
                uri,
                "held",
                count,
                None,
                track["name"],
                track["artists"],
                None,
                None,
                None,
            )
            for playlist in requested
            for uri, count in Counter(self.served.get(playlist)).items()
            if (track := self.catalog.get(uri))
        ]

    def refresh_after_delivery(self):
        catalog = self.catalog | self.delivered_catalog
        added = self.delivered_playlists
        merged = {
            p: self.playlists.get(p, []) + added.get(p, [])
            for p in self.playlists | added
        }
        models = Models(catalog, filter_min_tracks(merged, 10), self.word_vectors)
        rows = recommendation_rows(
            models, models.playlists, "hybrid", ["hybrid"], catalog
        )
        new = {(playlist, uri): (rank, score) for playlist, rank, uri, score in rows}
        old = {
            (playlist, uri): rank for playlist, rank, uri, *_ in self.recommend_hybrid()
        }
        changes = {
            (True, True): "stayed",
            (True, False): "left",
            (False, True): "entered",
        }
        return [
            (
                *pair,
                changes[pair in old, pair in new],
                old.get(pair),
                *new.get(pair, (None, None)),
            )
            for pair in old | new
        ]

    def recommend_with_attributes(self, word_vectors):
        attributes = (*DEFAULT_ATTRIBUTES, "loudness", "valence")
        catalog = {}
        for track, action in self._merged_catalog():
            in_vocab_count = sum(
                token in word_vectors for token in tokens(track, attributes)
            )
            catalog[track["track_uri"]] = track | {
                "action": action,
                "known": in_vocab_count,
            }
        columns = [
            "name",
            "artists",
            "action",
            "known",
            "content",
            "collaborative",
            "hybrid",
        ]
        models = Models(catalog, self.served, word_vectors, attributes)
        return recommendation_rows(models, self.served, "hybrid", columns, catalog)

    def model_overlap(self):
        rows = []
        for playlist, uris in self.served.items():
            collab, content, hybrid = (
                {row["track_uri"] for row in self.models.ranking(uris, m, 10)}
                for m in MODELS
            )
            sets = [
                content & collab,
                hybrid & content,
                hybrid & collab,
                hybrid - content - collab,
            ]
            rows += [(playlist, *map(len, sets))] if hybrid else []
        return rows

    def _answered_requests(self):
        defaults = {"model_type": "hybrid", "top_k": 10, "content_weight": 0.8}
        for raw in {
            row["request_id"]: row for row in self.table("recommend_requests")
        }.values():
            request = raw | {k: v for k, v in defaults.items() if raw[k] is None}
            model, weight = request["model_type"], request["content_weight"]
            uris = self.served.get(request["playlist_id"], [])
            is_valid = model in MODELS and (model != "hybrid" or 0 <= weight <= 1)
            if is_valid and self.models.counts(uris).any():
                rows = self.models.ranking(uris, model, request["top_k"], weight=weight)
                yield request, [
                    (row["rank"], model, row["track_uri"], row[model]) for row in rows
                ]

    def serve_requests(self):
        return [
            (request["request_id"], rank, request["playlist_id"], *rest)
            for request, response in self._answered_requests()
            for rank, *rest in response
        ]

    def stream_serve_requests(self):
        sort_key = itemgetter("requested_at", "request_id")
        ordered = sorted(self._answered_requests(), key=lambda pair: sort_key(pair[0]))
        latest = {
            request["playlist_id"]: (request, response) for request, response in ordered
        }
        return [
            (playlist, rank, request["request_id"], *rest)
            for playlist, (request, response) in latest.items()
            for rank, *rest in response
        ]

    def evaluate_stored_vectors(self):
        rows = _compare_models(self.catalog, self.playlists, self.word_vectors)
        return [
            (model, playlist_count, *rest) for model, playlist_count, _, *rest in rows
        ]

    def precision_recall_at_k(self):
        train, test = holdout(filter_min_tracks(self.playlists, 50), 10)
        models = Models(self.catalog, train, self.word_vectors)
        rows = []
        sizes = np.array([len(held_out) for held_out in test.values()])
        for model in MODELS:
            recs = {
                p: [r["track_uri"] for r in models.ranking(train[p], model, 50)]
                for p in test
            }
            for k in (1, 5, 10, 50):
                hits = np.array([len(set(recs[p][:k]) & set(test[p])) for p in test])
                rows.append(
                    (
                        model,
                        k,
                        len(test),
                        *map(fmean, [hits / k, hits / sizes, hits > 0]),
                    )
                )
        return rows

    def cross_validate(self):
        folds = two_fold_split(filter_min_tracks(self.playlists, 50))
        scores = [
            Models(self.catalog, train, self.word_vectors).accuracy(test, "hybrid")
            for train, test in folds
        ]
        return [
            (fold, len(test), sum(map(len, test.values())), scores[fold], fmean(scores))
            for fold, (_, test) in enumerate(folds)
        ]

    def grid_search_rank(self):
        rows = []
        for min_tracks in (50, 100):
            evaluate = cross_validator(
                self.catalog, filter_min_tracks(self.playlists, min_tracks)
            )
            results = [(k, evaluate("collaborative", rank=k)) for k in (5, 20, 50, 100)]
            rows += [(min_tracks, *row) for row in flag_best(results)]
        return rows

    def grid_search_blend_weight(self):
        evaluate = cross_validator(
            self.catalog, filter_min_tracks(self.playlists, 50), self.word_vectors
        )
        return flag_best([(w, evaluate("hybrid", weight=w)) for w in (0.2, 0.5, 0.8)])

    def compare_attribute_lists(self):
        train, test = holdout(filter_min_tracks(self.playlists, 50), 10)
        attribute_lists = {
            "default": DEFAULT_ATTRIBUTES,
            "extended": [*DEFAULT_ATTRIBUTES, "loudness", "valence"],
            "text": ["name", "artists", "release_date"],
            "audio": AUDIO_FEATURES,
        }
        rows = []
        for name, attributes in attribute_lists.items():
            models = Models(self.catalog, train, self.word_vectors, attributes)
            zero_vector_count = int(np.sum(models.lengths == 0))
            rows.append(
                (name, len(test), zero_vector_count, models.accuracy(test, "content"))
            )
        return rows

    def recommend_from_csv(self, word_vectors):
        catalog = self.delivered_catalog
        playlists = filter_min_tracks(self.delivered_playlists, 10)
        columns = ["name", "artists", "content", "collaborative", "hybrid"]
        models = Models(catalog, playlists, word_vectors)
        return recommendation_rows(
            models, playlists, "hybrid", columns, catalog, top_k=5
        )

    def evaluate_models(self, word_vectors):
        return _compare_models(
            self.delivered_catalog, self.delivered_playlists, word_vectors
        )

    def neighbour_report(self, word_vectors):
        catalog = {
            uri: track | {"names": ", ".join(parse_artist_list(track["artists"]) or [])}
            for uri, track in self.delivered_catalog.items()
        }
        models = Models(catalog, self.delivered_playlists, word_vectors)
        columns = ["name", "names", "album_name", "cosine"]
        return recommendation_rows(
            models, models.playlists, "content", columns, catalog, keep_held=True
        )


def cross_validator(catalog, playlists, word_vectors=None):
    """Return a function that computes mean two-fold accuracy for a model and its settings."""
    folds = [
        (Models(catalog, train, word_vectors), test)
        for train, test in two_fold_split(playlists)
    ]

    def evaluate(model, rank=20, **settings):
        if model != "content" and rank >= min(len(catalog), len(folds[0][0].playlists)):
            return None
        return fmean(
            models.accuracy(test, model, rank=rank, **settings)
            for models, test in folds
        )

    return evaluate


def _compare_models(catalog, playlists, word_vectors):
    train, test = holdout(filter_min_tracks(playlists, 50), 10)
    split_sizes = [sum(map(len, split.values())) for split in (train, test)]
    models = Models(catalog, train, word_vectors)
    return [
        (model, len(test), *split_sizes, models.accuracy(test, model))
        for model in MODELS
    ]
