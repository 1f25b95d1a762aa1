"""Column name constants for common grouping and join keys."""

DOMAIN = "domain_category"
NAME = "violation_name"
PAGE = "web_url_id"
TIME = "scraped_at"
