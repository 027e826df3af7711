"""Naive reference implementations of parsing, tokenization and scoring, one text at a time."""

import csv
import io
import math
from collections import defaultdict

import numpy as np
import regex

_FALLBACK_TOKEN_PATTERN = regex.compile(
    r"(?V1)\p{Han}|[[\p{L}\p{N}_]--\p{Han}]+|[^\p{Han}\p{L}\p{N}_\p{White_Space}]+"
)


def parse_csv_records(files):
    for file in files:
        reader = csv.reader(
            io.StringIO(file["body"].removeprefix("\ufeff"), newline="")
        )
        header, *records = [row for row in reader if row] or [[]]
        if {"evaluation", "label"} <= set(header):
            for record_number, record in enumerate(records, start=1):
                fields = {name: value for name, value in zip(header, record) if value}
                yield file["file_id"], record_number, fields.get(
                    "evaluation"
                ), fields.get("label")


def tokens(text, lexicon, max_word_length=8):
    result, position = [], 0
    while position < len(text):
        fallback_match = _FALLBACK_TOKEN_PATTERN.match(text, position)
        if not fallback_match:
            position += 1
            continue
        prefixes = (
            text[position : position + size] for size in range(max_word_length, 0, -1)
        )
        result.append(
            next((word for word in prefixes if word in lexicon), fallback_match[0])
        )
        position += len(result[-1])
    return result


def best_log_probability(text, lexicon, total_frequency, max_word_length=8):
    score = 0.0
    for han_run in regex.findall(r"\p{Han}+", text):
        best_scores = [0.0]
        for end in range(1, len(han_run) + 1):
            candidates = [
                han_run[start:end]
                for start in range(max(0, end - max_word_length), end)
            ]
            best_scores.append(
                max(
                    best_scores[end - len(word)]
                    + math.log(lexicon.get(word, 1) / total_frequency)
                    for word in candidates
                    if word in lexicon or len(word) == 1
                )
            )
        score += best_scores[-1]
    return score


def make_scorer(weight_rows):
    """Build an LSTM scoring function that returns the probability that a text is positive."""
    layer_rows, embedding = defaultdict(list), {}
    for row in sorted(weight_rows, key=lambda row: row["row_index"]):
        layer_rows[row["layer"]].append(row["weights"])
        if row["layer"] == "embedding":
            embedding[row["token"]] = np.array(row["weights"])
    weights = {name: np.array(rows) for name, rows in layer_rows.items()}

    def sigmoid(values):
        return 1 / (1 + np.exp(-values))

    def predict_probability(text):
        hidden = cell = np.zeros(len(weights["recurrent"]))
        for vector in [embedding[token] for token in text if token in embedding][-100:]:
            gate_inputs = (
                vector @ weights["kernel"]
                + hidden @ weights["recurrent"]
                + weights["bias"][0]
            )
            i, f, g, o = gate_inputs.reshape(4, -1)
            cell = sigmoid(f) * cell + sigmoid(i) * np.tanh(g)
            hidden = sigmoid(o) * np.tanh(cell)
        exp_logits = np.exp(hidden @ weights["dense"] + weights["dense_bias"][0])
        return float(exp_logits[1] / exp_logits.sum())

    return predict_probability
