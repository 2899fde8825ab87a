"""Reference implementations of article title cleaning and duplicate grouping."""

import re
from collections import Counter

from tests.brute_force.values import clean_text, nfkc, trim
from tests.support.tables import read_input_rows


def title(raw_title):
    text = clean_text(nfkc(raw_title))
    for pattern in (
        r"^\d{4}[-/.]\d\d?[-/.]\d\d? *",
        r"^\d{4}年\d\d?月\d\d?日 *",
        "^首页[> ]+",
        "[> ]*中心要闻[> ]*",
    ):
        text = re.sub(pattern, "", text, flags=re.ASCII)
    return trim(text)


def titles(data_dir):
    rows = read_input_rows(data_dir, "portal_articles")
    return [
        (row["line_no"], title(row["title"]), len(title(row["title"])) >= 6)
        for row in rows
    ]


def duplicate_groups(data_dir):
    """Find connected components by propagating the minimum label between rows that share a key until convergence."""
    keys = {
        row["line_no"]: (
            trim(row["source_url"]).split("#")[0],
            (
                clean_text(row["title"]),
                clean_text(row["source"]),
                row["publish_date"] or "",
            ),
        )
        for row in read_input_rows(data_dir, "portal_articles")
        if clean_text(row["title"]) and re.match("https?://", row["source_url"] or "")
    }
    labels, prev_labels = {line_no: line_no for line_no in keys}, None
    while labels != prev_labels:
        lines_by_label_desc = sorted(keys, key=labels.get, reverse=True)
        min_labels = {
            key: labels[line_no]
            for line_no in lines_by_label_desc
            for key in keys[line_no]
        }
        prev_labels, labels = labels, {
            line_no: min(min_labels[key] for key in keys[line_no]) for line_no in keys
        }
    group_sizes = Counter(labels.values())
    return [(line_no, label, group_sizes[label]) for line_no, label in labels.items()]
