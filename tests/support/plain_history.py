"""Pure-Python reference for aggregating findings across scans."""

from collections import defaultdict

from tests.support.plain_model import label, succeeded


def topics(name: str) -> list[str]:
    topic_flags = {
        "contrast": "color-contrast" in name,
        "images": "image-alt" in name or name in ("role-img-alt", "svg-img-alt"),
        "links": "link-name" in name,
        "buttons": "button-name" in name,
        "labels": "label" in name and "label-mismatch" not in name,
        "headings": "heading" in name,
        "landmarks": name.startswith("landmark") or name == "region",
        "ids": "duplicate-id" in name,
        "aria": "aria-" in name,
        "viewport": "meta-viewport" in name,
        "tabindex": "tabindex" in name,
        "frames": "frame-title" in name,
        "lists": name in ("list", "listitem"),
    }
    return [topic for topic, applies in topic_flags.items() if applies]


def daily_totals(clean_findings: list[dict]) -> list[tuple]:
    groups = defaultdict(list)
    for row in clean_findings:
        if row["domain_category"] is not None:
            measures = 1, row["violation_count"] or 0, row["high_severity"]
            groups[row["scraped_at"].date(), row["domain_category"]].append(measures)
    return [(*key, *map(sum, zip(*measures))) for key, measures in groups.items()]


def open_violations(findings: list[dict]) -> list[tuple]:
    successful = sorted(
        filter(succeeded, findings), key=lambda row: (row["scraped_at"], row["id"])
    )
    latest_scan_times = {row["web_url_id"]: row["scraped_at"] for row in successful}
    columns = "id", "scraped_at", "violation_impact", "violation_count"
    current = {
        (row["web_url_id"], label(row)): [row[name] for name in columns]
        for row in successful
        if row["scraped_at"] == latest_scan_times[row["web_url_id"]] and label(row)
    }
    return [(*key, *values) for key, values in current.items()]
