"""Single-machine reference implementations of the steps that cannot be expressed in SQL."""

import csv
import io
import re
from decimal import Decimal
from html.parser import HTMLParser
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import numpy as np

from cardlake.models.features import FEATURES
from cardlake.schemas import RAW_FIELDS


def parse_csv_records(text):
    """Parse CSV text into one dict of raw fields per record."""
    reader = csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline=""))
    header, *records = [cells for cells in reader if cells] or [[]]
    padded = (dict(zip(header, cells + [None] * len(header))) for cells in records)
    return [
        {name: record.get(key) for name, key in RAW_FIELDS.items()} for record in padded
    ]


def quote(text):
    cleaned = (text or "").replace(",", "").strip(" ")
    is_number = re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", cleaned
    )
    return (
        int(Decimal(cleaned)) if is_number and abs(Decimal(cleaned)) < 10**8 else None
    )


def parse_xml_quotes(xml_body):
    try:
        root = minidom.parseString(xml_body or "").documentElement
    except ExpatError:
        return {}
    return {
        entry.getAttribute("CurrencyCode"): quote(entry.getAttribute("Transfer"))
        for entry in reversed(root.getElementsByTagNameNS(None, "Exrate"))
        if entry.hasAttribute("CurrencyCode")
    }


class _RateTableParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.rows = []
        self.inside = set()

    def handle_starttag(self, tag, attrs):
        if (
            tag != "table"
            or "table-responsive" in (dict(attrs).get("class") or "").split()
        ):
            self.inside.add(tag)
        if {"table", "tbody"} <= self.inside:
            if tag == "tr":
                self.rows.append([])
            elif tag == "td":
                self.rows[-1].append("")

    def handle_endtag(self, tag):
        self.inside.discard(tag)

    def handle_data(self, data):
        if {"table", "tbody", "td"} <= self.inside:
            self.rows[-1][-1] += data.strip()


def parse_html_quotes(html_body):
    parser = _RateTableParser()
    parser.feed(html_body or "")
    rows = (cells for cells in reversed(parser.rows) if len(cells) >= 5 and cells[0])
    return {cells[0].upper(): quote(cells[4]) for cells in rows}


def extract_usd_quote(poll):
    """Return the source and USD rate of a poll, falling back from XML to HTML."""
    if (rate := parse_xml_quotes(poll["xml_body"]).get("USD")) is not None:
        return "xml", rate
    if (rate := parse_html_quotes(poll["html_body"]).get("USD")) is not None:
        return "html", rate
    return "none", None


def feature_matrix(rows, columns=FEATURES):
    return np.array([[float(row[name]) for name in columns] for row in rows])


def standardise(matrix, reference=None):
    reference = matrix if reference is None else reference
    has_variance = np.ptp(reference, axis=0) > 0
    return (matrix - reference.mean(axis=0)) / np.where(
        has_variance, reference.std(axis=0), np.inf
    )


def squared_distances(points, centroids):
    return ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2)


def segment_centroids(points, segments):
    segments = np.array(segments)
    return np.array(
        [points[segments == segment].mean(axis=0) for segment in np.unique(segments)]
    )


def clustering_quality(points, segments):
    """Return the fraction of points assigned to their nearest centroid, and the inertia."""
    assignments = np.unique(segments, return_inverse=True)[1]
    distances = squared_distances(points, segment_centroids(points, segments))
    assigned_distances = distances[np.arange(len(points)), assignments]
    return (
        np.mean(assigned_distances <= distances.min(axis=1) + 1e-9),
        assigned_distances.sum(),
    )


def roc_auc(rows):
    fraud, non_fraud = (
        np.array([row["score"] for row in rows if row["is_fraud"] == label])
        for label in (1, 0)
    )
    return np.mean(
        [
            np.mean(score > non_fraud) + np.mean(score == non_fraud) / 2
            for score in fraud
        ]
    )
