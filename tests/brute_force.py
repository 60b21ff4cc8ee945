"""Brute-force reference implementations in plain Python, used to compute expected results."""

from __future__ import annotations

import html
import io
import re
import zipfile
from collections.abc import Sequence
from datetime import datetime, timedelta

import numpy as np


def is_event(row: Sequence, threshold: float = 0.7) -> bool:
    return any(
        utilization is not None and utilization >= threshold for utilization in row[3:5]
    )


def compute_risk_labels(
    rows: Sequence[Sequence], horizon_days: int = 30
) -> dict[int, int]:
    """Return the risk label by row ID. Rows start with ID, node, time, and received and transmitted utilisation."""
    if horizon_days == 0:
        return {row[0]: int(is_event(row)) for row in rows}
    events = [row for row in rows if is_event(row) and row[2] is not None]
    horizon = timedelta(days=horizon_days)
    return {
        row_id: int(
            time is not None
            and any(
                event[1] == node and time < event[2] <= time + horizon
                for event in events
            )
        )
        for row_id, node, time, *_ in rows
    }


def average_precision(labels: Sequence[int], scores: Sequence[float]) -> float:
    labels, scores = np.asarray(labels), np.asarray(scores)
    precisions = [labels[scores >= score].mean() for score in scores[labels == 1]]
    return float(np.mean(precisions)) if precisions else 0.0


def compute_roc_auc(labels: Sequence[int], scores: Sequence[float]) -> float | None:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    differences = scores[labels == 1][:, None] - scores[labels == 0]
    return float((np.sign(differences) + 1).mean() / 2) if differences.size else None


def fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a class-balanced, L2-regularised logistic regression with Newton's method. The intercept is returned last."""
    design_matrix = np.column_stack([features, np.ones(len(labels))])
    weights = len(labels) / (2 * np.bincount(labels)[labels])
    penalty = np.diag([1.0] * features.shape[1] + [0.0])
    coefficients = np.zeros(design_matrix.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-design_matrix @ coefficients))
        gradient = design_matrix.T @ (weights * (p - labels)) + penalty @ coefficients
        coefficients -= np.linalg.solve(
            (design_matrix.T * (weights * p * (1 - p))) @ design_matrix + penalty,
            gradient,
        )
    return coefficients


def parse_first_sheet(content: bytes) -> dict[int, dict[str, str]]:
    """Return the non-empty cells by row number and column letter. Uses regexes, so it only handles simple XML."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return {}
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        parts = {
            name.removeprefix("xl/"): archive.read(name).decode()
            for name in archive.namelist()
        }

    def extract_text(xml: str) -> str:
        return html.unescape(re.sub("<[^>]*>", "", xml))

    relationship_id = re.search('<sheet [^>]*r:id="(.*?)"', parts["workbook.xml"])[1]
    sheet_xml = parts[
        re.search(
            f'Id="{relationship_id}"[^>]*Target="(.*?)"',
            parts["_rels/workbook.xml.rels"],
        )[1]
    ]
    shared_strings = re.findall(
        "<si>(.*?)</si>", parts.get("sharedStrings.xml", ""), re.DOTALL
    )
    rows: dict[int, dict[str, str]] = {}
    for column_letter, row_number, attributes, cell_xml in re.findall(
        r'<c r="([A-Z]+)(\d+)"([^>/]*)>(.*?)</c>', sheet_xml, re.DOTALL
    ):
        value = extract_text(
            shared_strings[int(extract_text(cell_xml))]
            if 't="s"' in attributes
            else cell_xml
        )
        if 's="1"' in attributes:
            value = str(
                datetime(1899, 12, 30) + timedelta(seconds=round(float(value) * 86_400))
            )
        if value:
            rows.setdefault(int(row_number), {})[column_letter] = value
    return rows
