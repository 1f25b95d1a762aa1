"""Pure-Python, row-by-row reference for preprocessing findings, TF-IDF and scoring."""

import json
import math
import re
from collections import Counter

from tests.support.tables import load

TEXT_COLUMNS = (
    "affected_html_elements",
    "supplementary_information",
    "violation_description",
)
DOMAIN_ALIASES = {
    "Ecommerce": "E-commerce",
    "TechnologyScienceResearch": "Technology Science and Research",
}


def strip(text: str | None) -> str:
    return (text or "").strip()


def label(row: dict) -> str:
    return strip(row["violation_name"])


def normalize_domain(row: dict) -> str | None:
    return DOMAIN_ALIASES.get(row["domain_category"], row["domain_category"])


def succeeded(row: dict) -> bool:
    return (
        strip(row["scrape_status"]).lower()
        in "scraped success successful true 1 yes".split()
    )


def is_high_severity(row: dict) -> bool:
    score = strip(row["violation_score"])
    has_high_score = (
        re.fullmatch(r"\+?[0-9.]+(e[0-9]+)?", score) and 4 <= float(score) < math.inf
    )
    return bool(has_high_score) or strip(row["violation_impact"]).lower() in (
        "critical",
        "serious",
    )


def text(row: dict, columns=TEXT_COLUMNS) -> str:
    return " ".join(filter(None, (strip(row[column]) for column in columns)))


def training_rows(findings: list[dict], get_text=text) -> list[dict]:
    valid_rows = [
        row for row in findings if succeeded(row) and label(row) and get_text(row)
    ]
    label_counts = Counter(map(label, valid_rows))
    return [row for row in valid_rows if label_counts[label(row)] >= 3]


def listed_types(data_dir: str) -> set[str]:
    names = set()
    for row in load(data_dir, "severity_lists"):
        try:
            content = json.loads(row["content"])
        except ValueError:
            continue
        if isinstance(content, list):
            names |= {item.strip() for item in content if isinstance(item, str)}
    return names


class ReferenceModel:
    def __init__(self, model_dir: str):
        terms = load(model_dir, "model_terms")
        classes = load(model_dir, "model_classes")
        self.idf = {row["term"]: row["idf"] for row in terms}
        self.weights = {row["term"]: row["weights"] for row in terms}
        self.intercepts = {row["violation_name"]: row["intercept"] for row in classes}

    def vector(self, content: str) -> dict[str, float]:
        words = re.findall(r"\w\w+", content.lower())
        counts = Counter(words + [" ".join(bigram) for bigram in zip(words, words[1:])])
        tfidf = {
            term: n * self.idf[term] for term, n in counts.items() if term in self.idf
        }
        norm = math.hypot(*tfidf.values())
        return {term: value / norm for term, value in tfidf.items()}

    def scores(self, content: str) -> dict[str, float]:
        scores = dict(self.intercepts)
        for term, value in self.vector(content).items():
            for entry in self.weights[term]:
                if entry["violation_name"] in scores:
                    scores[entry["violation_name"]] += value * entry["weight"]
        return scores

    def best(self, content: str, k: int = 10) -> list[tuple[str, float]]:
        return sorted(
            self.scores(content).items(), key=lambda pair: (-pair[1], pair[0])
        )[:k]
