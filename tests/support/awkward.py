"""Build a data directory of synthetic edge-case test data."""

import random
from pathlib import Path

from tests.support.tables import day, make_fetch, make_finding, load, write_data_dir

VIOLATION_NAMES = [
    *"region Region image-alt link-name button-name duplicate-id-ref aria-x list label".split(),
    *[
        "",
        "  ",
        "region\u00a0",
        "\tlist",
        "domain_category",
        "a.b`c",
        'say "hi", twice',
    ],
    *["field-label-mismatch", "heading-label", "\U0001f33f", "\uffee", "règle", None],
]
COLUMN_VALUES = {
    "web_url": [
        "https://A.example:80/x",
        "http://b.example?q",
        "b.example/x",
        "x:///y",
        "",
        None,
    ],
    "domain_category": [
        "Ecommerce",
        "E-commerce",
        "ecommerce",
        "",
        ' Civic, "Offices" ',
        None,
    ],
    "scrape_status": ["scraped"] * 6 + ["\u2003Scraped\t", "TRUE", "failed", "", None],
    "html_file_path": [
        "a.html",
        " a.html\u00a0",
        "A.HTML",
        "empty.html",
        "bad.html",
        "",
        None,
    ],
    "violation_description": ["Needs a name", "ÉCLAIR à la x y crème", " ", None],
    "affected_html_elements": [
        '<a\r\nhref="x\\">',
        "<p>one  two</p>",
        "\r",
        "#",
        "x",
        "",
        None,
    ],
    "violation_category": [*"ABCDEFGHIJKL", "Unknown", "", None],
    "violation_impact": [
        "minor",
        "moderate",
        "serious",
        "critical",
        " Serious",
        "unrated",
        None,
    ],
    "violation_score": [
        "1",
        "3.5",
        "\u00a04 ",
        "+.4e1",
        "4d",
        "3,5",
        "NaN",
        "1e999",
        "",
        None,
    ],
    "violation_count": [0, 1, 2, 1500, None],
    "wcag_reference": ["1.1, 1.1,,2.4\u00a0", "2.4", ",", "", None],
    "supplementary_information": ['{"note": "ok ok"}', "\u3000", None],
}

HTML_FRAGMENTS = [
    *[
        "<h1>Top</h1>",
        "<H3 CLASS=deep>Deep</h4>",
        "<h2></h2>",
        "<main>",
        "<nav role='MAIN'>",
    ],
    *[
        "<img src=a.png>",
        "<img alt='\u00a0'>",
        '<img data-alt="x" alt>',
        "<img alt=ok title='a>b'/>",
    ],
    *[
        "<a href='#top'></a>",
        "<a href=/x?a=1&amp;b=2> <i></i> </A>",
        "<a ARIA-LABEL=''></a>",
    ],
    *[
        "<button>&nbsp;</button>",
        "<button>\n</button>",
        "<button><a>in</a></button>",
        "<br/>",
    ],
    *[
        '<p id="a.b">',
        '<b ID="A.B">',
        "<i data-id='a.b'>",
        '<u id="x>y">',
        '<s id="" id="q">',
    ],
    *[
        "<ul><li>one<li>two</li></ul>",
        "<ol>\r\n<li>x</li></OL>",
        '<span tabindex = "-1">',
    ],
    *[
        "<!-- <img> --><!DOCTYPE html>",
        "<script>if(a<b)x='</p>&amp;<img>'</script>",
        "<?pi?>",
    ],
    *[
        "<STYLE>p{color:#777}</STYLE >",
        "Fish &amp chips &copy; &#x1F33F; &#150; &notit; &bogus; ",
    ],
    *[
        "<label for='f&#49;'>",
        "<input id=f1>",
        "<input type=HIDDEN>",
        "<select aria-label=' x'>",
    ],
    *[
        '<html lang="fr">',
        "<iframe src=x></iframe>",
        "<meta name='viewport' content=x>",
    ],
    "<p style='COLOR : #FFF; background-color:rgb( 0,10 ,255 )' style='color:red'>",
    '<p style="color:#123456;background-color:#eee;color:inherit">',
    '<p style="color:rgb(256,0,0);background-color:#eee">',
    "<li>" + "long \u2003 \U0001f33f " * 60 + "</li>",
    "plain\u00a0\ttext ",
]
HTML_ENDINGS = [
    "",
    "",
    "",
    '<div class="cut',
    "<a href='x>y",
    "<script>open <b>",
    "<!-- open <b>",
    "</",
]


def random_pages(count: int, seed: int = 7) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(HTML_FRAGMENTS, k=rng.randrange(25)))
        + rng.choice(HTML_ENDINGS)
        for _ in range(count)
    ]


def build_data_dir(output_dir: Path, template_dir: str) -> str:
    """Write the test tables, using ``template_dir``'s model and lookup tables plus edge cases."""
    rng = random.Random(11)
    findings = [
        make_finding(
            rng.choice(VIOLATION_NAMES) if i % 20 else f"custom-{i}",
            page=rng.choice([0, rng.randrange(60)]),
            scraped_at=day(rng.randint(1, 3), hour=rng.choice([0, 23])),
            **{column: rng.choice(values) for column, values in COLUMN_VALUES.items()},
        )
        for i in range(900)
    ]
    fetches = [
        make_fetch(
            html,
            web_url_id=rng.choice([None, 0, rng.randrange(70)]),
            fetched_at=day(rng.randint(1, 2)),
            domain_category=rng.choice(COLUMN_VALUES["domain_category"]),
            source_value="<inline> & 'quoted'",
        )
        for html in [*random_pages(200), "", " \n", None, None]
    ]
    files = {
        "a.html": b" <p>caf\xc3\xa9\r\n\r</p>\n",
        "empty.html": b"",
        "bad.html": b"\xff\xc0\x80",
        "_odd/../mixed %+.html": b"\xef\xbb\xbf<img>\xe9\xef\xbf\xbd\r\xed\xa0\x80\n\xf0\x9f\x8c",
    }
    exports = {
        "empty.csv": b"",
        "blank.csv": b"\r\n\n",
        "header only.csv": b"id,violation_name",
        "_mixed.csv": (
            b'\n Violation Name ,"ID",violation_count,scraped_at,extra\r\n'
            b'"a ""b"",\r\nc\\",\xa07 ,1.5,2025-01-31T23:59:59Z,\r\n\r\n'
            b'caf\xe9 ,99999999999999999999,-3,2025-02-30T00:00:00Z\n""\n,,,,,\n \nlist,+5,2,2025'
        ),
    }
    severity_json = [
        '["list", 7, null, ["region"], {"a": "b"}]',
        '["label"] x',
        "['tabindex']",
        "",
    ]
    copied_tables = (
        "group_categories",
        "survey_stats",
        "rule_assumptions",
        "model_classes",
        "model_terms",
    )
    return write_data_dir(
        output_dir,
        violations=findings + findings[:40] + [findings[1]] * 50,
        page_fetches=fetches + fetches[:20],
        html_files=[
            {"html_file_path": k, "modified_at": day(1), "content": v}
            for k, v in files.items()
        ],
        csv_exports=[
            {"file_name": k, "modified_at": day(1), "content": v}
            for k, v in exports.items()
        ],
        user_groups=[
            *load(template_dir, "user_groups"),
            {"affected_users": "", "violations": "list,list,\u00a0règle,"},
        ],
        severity_lists=[
            *load(template_dir, "severity_lists"),
            *[
                {"file_name": str(i), "content": text}
                for i, text in enumerate(severity_json)
            ],
        ],
        **{name: load(template_dir, name) for name in copied_tables},
    )
