"""Tests for main text extraction from web pages. All sites are synthetic."""

import html
import random
import re
from itertools import combinations

import pytest

from keyloom import scratch
from keyloom.llm import queries, side_parts, wrappers
from keyloom.llm.tree_matching import Slot, match
from tests.llm.samples import PAGES_SCHEMA, collect_by_id, prose


def parts(seed):
    """Return the layout placeholder values for one page and its expected article text."""
    paragraphs = [prose(f"{seed}p{i}", 30) for i in range(2 + seed % 4)]
    fields = {
        "title": prose(f"{seed}t", 5),
        "body": "".join(f"<p>{text}</p>" for text in paragraphs),
        "divs": "".join(f"<div>{text}</div>" for text in paragraphs),
        "breaks": "<br><br>".join(paragraphs),
        "links": "".join(
            f'<li><a href="/{i}">{prose(f"{seed}l{i}", 6)}</a>' for i in range(9)
        ),
        "advert": prose(f"{seed}a", 12),
        "teaser": prose(f"{seed}s", 150),
        "remarks": "".join(
            f"<div class=c><b>user</b><p>{prose(f'{seed}c{i}', 60)}</div>"
            for i in range(6)
        ),
        "signed": "".join(
            f"<li><p>{prose(f'{seed}r{n}', 40)}.</p><cite>{prose(seed + n, 2)}</cite>"
            for n in range(5)
        ),
        "optional": "<div><p>Closed on holidays.</div>" * (seed % 2),
    }
    return fields, "\n\n".join([fields["title"], *paragraphs])


LEGAL_TEXT = prose("legal", 300)
LAYOUTS = {
    "semantic": """<header><h1>Site</h1></header><nav><ul>{links}</ul></nav><main><article><header><h1>{title}</h1>
        <p>{advert}</header>{body}<aside>{advert}</aside><section id=comments>{remarks}</section></article></main>""",
    "unnamed": f"<div><ul>{{links}}</ul></div>{{optional}}<div><h1>{{title}}</h1>{{body}}</div><div><p>{LEGAL_TEXT}</div>",
    "notice_inside": """<div class=x1>{advert}</div><div class=q><h1>{title}</h1><p class=k>Read us daily.</p>{body}
        <div>Tell your friends about this story.</div></div>""",
    "table": "<table><tr><td><ul>{links}</ul><td><h1>{title}</h1>{breaks}<td>{advert}<tr><td>Our address</table>",
    "enclosed": """<form><div class="page sidebar-layout"><div><h1>{title}</h1></div><div class=text>{divs}</div>
        <div class=sidebar>{advert}</div></div></form>""",
    "unmarked_remarks": "<div class=w><div class=y><h1>{title}</h1>{body}</div><div class=z>{remarks}</div></div>",
    "links_inside": "<article><h1>{title}</h1>{body}<ul>{links}</ul></article>",
    "modifiers": "<h1>{title}</h1><div class='story has-comments tag-social'>{body}</div><div id=ad2>{advert}</div>",
    "long_teaser": "<div class=u><h1>{title}</h1>{body}</div><div class=v><p>{teaser}</div>",
    "bare": "<p>Welcome to our site.</p><ul>{links}</ul><div><h1>{title}</h1>{body}</div>",
}
# Layouts in which article content and boilerplate are easily confused.
MISLEADING_LAYOUTS = {
    "inline_advert": "<article><h1>{title}</h1> <span class=ad><span>Buy</span> {advert}</span>{body}</article>",
    "custom_elements": """<sidebar-layout><article><h1>{title}</h1>{body}<comment-list><p>{teaser}</comment-list>
        </article></sidebar-layout>""",
    "unclosed_link": "<a class=menu href=/>Home<article><h1>{title}</h1>{body}</article>",
    "labelled": "<article><h1>{title}</h1>{body}<div aria-label=Advertisement>{advert}</div></article>",
    "captioned": """<main><h1>{title}</h1><div><h4>Anzeige</h4>{advert}</div>{body}
        <section><h3>Reader comments (1)</h3><p>{teaser}</section></main>""",
    "remarks_inside": "<article><h1>{title}</h1>{body}<div class=z><h3>Your views</h3>{remarks}</div></article>",
    "loose_remarks": "<div class=y><h1>{title}</h1>{body}{remarks}</div>",
    "linked_headline": "<div><h1 class=t><a href=/self>{title}</a></h1><div class=y>{body}</div></div>",
    "second_level_headline": "<div><h1>Site</h1></div><div class=w><h2>{title}</h2><div class=y>{body}</div></div>",
    "named_header": "<div><div class=post-header><h1>{title}</h1><p>{advert}</div><div class=y>{body}</div></div>",
    "header_of_a_post": "<header><h1>Site</h1></header><div class=post><header><h1>{title}</h1></header>{body}</div>",
    "free_of_adverts": "<div><h1>{title}</h1><div class='text ad-free'>{body}</div></div>",
    "outweighed": f"<div class=content-sidebar-wrap><div><h1>{{title}}</h1>{{body}}</div></div><div>{LEGAL_TEXT}</div>",
    "body_named_for_adverts": "<article><h1>{title}</h1><div class='story-body inline-ads'>{body}</div></article>",
    "body_named_for_sharing": "<h1>{title}</h1><div class='article-body js-share-target'>{body}</div>",
    "body_named_only_so": "<article><h1>{title}</h1><div class=ad>{advert}</div><div class=promo>{body}</div>",
    "suggested_advert": "<article><h1>{title}</h1><div class=ad-leaderboard>{advert}</div>{body}</article>",
    "notice_among_boxes": "<div><h1>{title}</h1><div>Tell your friends.</div>{divs}</div>",
    "grid": """<div class=row><div class=col-8><h1>{title}</h1>{body}</div><div class=col-4><p>{advert}</div></div>
        <div class=row><div class=col-12><p>Our address</div></div>""",
    "advert_above_the_headline": "<main><div>{advert}</div><h1>{title}</h1>{body}</main>",
    "cited_remarks": "<main><h1>{title}</h1>{body}<ol><li><cite>A</cite> {advert}<li><cite>B</cite> {teaser}</main>",
    "listed_remarks": "<article><h1>{title}</h1>{body}<ol>{signed}</ol></article>",
}
# Articles with six text blocks, some of which resemble boilerplate. Placeholder {6} is an ad.
WHOLE_ARTICLES = {
    "closing_paragraph": "<div><h1>{0}</h1><div class=y><p>{1}<p>{2}<p>{3}<p>{4}</div><p>{5}</div>",
    "comment_in_code": "<article><h1>{0}</h1><p>{1}<p>{2}<p>{3}<pre><span class=comment>{4}</span></pre><p>{5}",
    "sections": "<article><h1>{0}</h1><p>{1}<div class=s><h2>{2}</h2><p>{3}</div><div class=s><h2>{4}</h2><p>{5}",
    "interview": "<div><h1>{0}</h1><h2>{1}</h2><div class=turn><b>{2}</b><p>{3}</div><div class=turn><b>{4}</b><p>{5}",
    "table_header": "<article><h1>{0}</h1><p>{1}<table><tr class=header><th>{2}<th>{3}<tr><td>{4}<td>{5}</table>",
    "related_work": "<article><h1>{0}</h1><p>{1}<p>{2}<section id=related-work><h2>{3}</h2><p>{4}</section><p>{5}",
    "social_history": "<main><h1>{0}</h1><p>{1}<section id=social-history><p>{2}<p>{3}</section><h2 id=ad>{4}</h2>{5}",
    "split_body": "<main><h1>{0}</h1><div class=a><p>{1}<p>{2}<p>{3}<p>{4}</div><div>{6}</div><div class=b><p>{5}",
    "split_unnamed": "<div><h1>{0}</h1><div><p>{1}<p>{2}<p>{3}</div><div class=ad>{6}</div><div><h2>{4}</h2><p>{5}",
    "standfirst": "<main><div class=a><h1>{0}</h1><p>{1}</div><div class=b><p>{2}<p>{3}<p>{4}</div><p>{5}</main>",
    "cited_list": "<main><h1>{0}</h1><p>{1}<ol><li><cite>{2}</cite><li><cite>{3}</cite></ol><p>{4}<p>{5}</main>",
    "closing_list": "<main><h1>{0}</h1><div><p>{1}<p>{2}<p>{3}</div><ul><li>{4}<li>{5}</ul></main><div><p>{6}</div>",
}


def extract_texts(frame, pages, **options):
    pages_df = frame(
        [(page_id, *page) for page_id, page in enumerate(pages)], PAGES_SCHEMA
    )
    texts_by_id = collect_by_id(
        wrappers.extract_main_text(pages_df, **options), "text", key="page_id"
    )
    return [texts_by_id[page_id] for page_id in range(len(pages))]


def extract_texts_by_host(frame, pages_by_host, **options):
    """Assign each list of pages its own host and return the extracted texts under the same keys."""
    pages = [
        (f"https://Site{i}.example:80/", page)
        for i, host_pages in enumerate(pages_by_host.values())
        for page in host_pages
    ]
    texts = iter(extract_texts(frame, pages, **options))
    return {
        host: [next(texts) for _ in host_pages]
        for host, host_pages in pages_by_host.items()
    }


def filled(layout, pages):
    return [layout.format(**parts(seed)[0]) for seed in range(pages)]


def expected_articles(pages):
    return [parts(seed)[1] for seed in range(pages)]


def test_learns_host_template_in_each_cohort(frame):
    actual = extract_texts_by_host(
        frame,
        {name: filled(layout, 60) for name, layout in LAYOUTS.items()},
        cohort_layouts=1,
    )
    assert [name for name in actual if actual[name] != expected_articles(60)] == []


def test_extracts_exact_article_from_misleading_markup(frame):
    pages_by_host = {
        (name, n_pages): filled(layout, n_pages)
        for name, layout in MISLEADING_LAYOUTS.items()
        for n_pages in (4, 40)
    }
    assert [
        host
        for host, actual in extract_texts_by_host(frame, pages_by_host).items()
        if actual != expected_articles(host[1])
    ] == []


def test_preserves_article_content_that_resembles_boilerplate(frame):
    pages = [[prose(f"{seed}b{block}", 5) for block in range(7)] for seed in range(20)]
    pages_by_host = {
        name: [layout.format(*blocks) for blocks in pages]
        for name, layout in WHOLE_ARTICLES.items()
    }
    expected = ["\n\n".join(blocks[:6]) for blocks in pages]
    assert [
        name
        for name, actual in extract_texts_by_host(frame, pages_by_host).items()
        if actual != expected
    ] == []


def test_preserves_repeated_subheadings_and_removes_closing_line_at_any_host_size(
    frame,
):
    layout = "<article><h1>{}</h1><h2>Ingredients</h2><ul><li>{}<li>Salt</ul><h2>Method</h2><p>{}<p>Follow us."
    recipes = [
        [prose(f"{seed}b{block}", 8) for block in range(3)] for seed in range(200)
    ]
    sizes = (2, 3, 11, 12, 64, 65, 200)
    actual = extract_texts_by_host(
        frame,
        {size: [layout.format(*blocks) for blocks in recipes[:size]] for size in sizes},
    )
    expected = [
        "{}\n\nIngredients\n\n{}\n\nSalt\n\nMethod\n\n{}".format(*blocks)
        for blocks in recipes
    ]
    assert actual == {size: expected[:size] for size in sizes}


def test_preserves_list_items_shared_across_pages(frame):
    rng = random.Random(0)
    ingredients = [prose(f"item{seed}", 2) for seed in range(25)]
    recipes = [
        [prose(f"{seed}t", 4), *rng.sample(ingredients, 4), prose(seed, 30)]
        for seed in range(200)
    ]
    layout = "<article><h1>{}</h1><section><ul class=needs><li>{}<li>{}<li>{}<li>{}</ul></section><p>{}</article>"
    actual = extract_texts_by_host(
        frame,
        {
            size: [layout.format(*blocks) for blocks in recipes[:size]]
            for size in (3, 200)
        },
    )
    assert actual == {size: list(map("\n\n".join, recipes[:size])) for size in actual}


def test_removes_unmarked_boilerplate_at_any_dom_width_and_depth(frame):
    base_layout = "<div>{advert}</div><div><h1>{title}</h1><div>We use biscuits.</div>{body}</div><div><p>Our address</div>"
    distinct_divs = [
        f"<div class={prose(i, 1, 10**9)}>Box {i}</div>" for i in range(3000)
    ]
    layouts = {
        f"{width} kinds": "".join(distinct_divs[:width]) + base_layout
        for width in (0, 47, 48, 49, 3000)
    }
    layouts |= {
        f"{width} equal siblings": "<div>Box</div>" * width + base_layout
        for width in (5, 6, 8, 9, 500)
    }
    layouts |= {
        f"depth {depth}": "<div>" * depth + base_layout
        for depth in (3, 77, 79, 80, 500, 5000)
    }
    actual = extract_texts_by_host(
        frame, {name: filled(layout, 6) for name, layout in layouts.items()}
    )
    assert [name for name in actual if actual[name] != expected_articles(6)] == []


def test_tree_alignment_detects_template_with_varying_class_names(frame):
    layout = "<div class='{0} page'><h1>{{title}}</h1><div class='{0} tip'>Read us daily.</div>{{body}}</div>"
    pages = [
        layout.format(prose(seed, 1)).format(**parts(seed)[0]) for seed in range(10)
    ]
    assert extract_texts_by_host(frame, {"site": pages}) == {
        "site": expected_articles(10)
    }


def test_removes_closing_paragraph_shared_by_all_articles(frame):
    page_fields, expected = zip(*map(parts, range(20)), strict=True)
    layout = "<article><h1>{title}</h1>{body}<p>Thanks for reading.</p></article>"
    assert extract_texts(
        frame,
        [("https://site.example", layout.format(**fields)) for fields in page_fields],
    ) == list(expected)


def test_extraction_is_consistent_across_small_and_large_hosts(frame):
    closing_layout = (
        "<article><h1>{title}</h1>{body}<p>Thanks for reading.</p></article>"
    )
    rotating_layout = "<div class=r><h1>{title}</h1><div class=k>Offer number {offer}.</div>{body}</div>"
    unique_id_layout = (
        "<div class=s id='{title}'><h1>{title}</h1>{body}<p>See you soon.</p></div>"
    )
    rare_layouts = (
        [closing_layout] * 20
        + [LAYOUTS["notice_inside"]] * 2
        + [rotating_layout] * 30
        + [unique_id_layout] * 20
    )
    layouts = rare_layouts + [LAYOUTS["long_teaser"]] * 600
    page_fields, expected = zip(*map(parts, range(len(layouts))), strict=True)
    pages = [
        layout.format(**page_fields[seed], offer=seed // 2)
        for seed, layout in enumerate(layouts)
    ]
    small_host_pages = [
        ("https://small.example", page) for page in pages[: len(rare_layouts)]
    ]
    large_host_pages = [("https://large.example", page) for page in pages]
    assert extract_texts(frame, small_host_pages + large_host_pages) == [
        *expected[: len(rare_layouts)],
        *expected,
    ]


def test_preserves_duplicate_articles_and_shared_lines_across_cohorts(frame):
    layout = "<div>{}</div><div><h1>{}</h1><p>{}<p>{}</div>"
    lines = ["A line in many of them."] * 40 + [
        prose(f"{seed}l", 6) for seed in range(60)
    ]
    articles = [
        (prose(f"{seed}t", 5), line, prose(seed, 50)) for seed, line in enumerate(lines)
    ] * 3
    pages = [
        ("https://site.example", layout.format(prose(f"{seed}a", 4), *article))
        for seed, article in enumerate(articles)
    ]
    assert extract_texts(frame, pages) == ["\n\n".join(article) for article in articles]


def test_handles_mixed_layouts_when_rules_exceed_broadcast_threshold(
    frame, monkeypatch
):
    monkeypatch.setattr(scratch, "BROADCAST_BYTES", 0)
    page_fields, expected = zip(*map(parts, range(400)), strict=True)
    layouts = random.Random(0).choices(list(LAYOUTS.values()), k=len(page_fields))
    pages = [
        ("https://site.example", layout.format(**fields))
        for layout, fields in zip(layouts, page_fields, strict=True)
    ]
    assert extract_texts(frame, pages) == list(expected)


def test_learns_template_only_from_pages_on_same_host(frame):
    (first, article), (second, _) = parts(0), parts(1)
    first, second = (
        LAYOUTS["notice_inside"].format(**fields) for fields in (first, second)
    )
    texts = extract_texts(
        frame,
        [
            ("http://a.example/1", first),
            ("http://a.example/2", second),
            ("http://b.example", first),
        ],
    )
    assert texts[0] == article
    assert "Read us daily." in texts[2]


def test_preserves_duplicate_articles_and_shared_lines(frame):
    layout = "<div>{}</div><div><h1>{}</h1><p>A line in all of them.</p><p>{}</p></div>"
    articles = [("Copied", prose(1, 50))] * 20 + [
        ("Other", prose(2, 50)),
        ("Third", prose(3, 50)),
    ]
    pages = [
        ("http://a.example", layout.format(prose(seed, 4), *article))
        for seed, article in enumerate(articles)
    ]
    near_duplicates = [
        ("Revised", f"{prose(4, 50)} {ending}") for ending in ("one", "two")
    ]
    pages += [
        ("http://b.example", layout.format("menu", *article))
        for article in near_duplicates
    ]
    pages += [("http://c.example", layout.format("menu", *articles[0]))] * 2
    expected = [
        f"{title}\n\nA line in all of them.\n\n{body}"
        for title, body in articles + near_duplicates + articles[:2]
    ]
    assert extract_texts(frame, pages) == expected


def test_handles_edge_case_pages(frame):
    paragraphs = [prose(seed, 3) for seed in range(20_000)]
    cases = {
        None: "",
        "": "",
        "<nav>Home</nav><footer>Bye</footer>": "",
        "plain  text": "plain text",
        "<p>a&amp;b &lt;i&gt;&nbsp;caf&eacute;\n&#x1F600; un<b>bro</b>ken<br>line": "a&b <i> café 😀 unbroken line",
        "<script>'</p>'</script><p><b>one<p>two</i><!-- x --><p hidden>no<p>three<![oops]>": "one\n\ntwo\n\nthree",
        "<div>" * 5000 + "deep": "deep",
        "".join(f"<div>{text}</div>" for text in paragraphs): "\n\n".join(paragraphs),
        "".join(f"<p class='{text}'>{text}" for text in paragraphs): "\n\n".join(
            paragraphs
        ),
    }
    urls = [None, "", "no address"] * len(cases)
    assert extract_texts(frame, list(zip(urls, cases))) == list(cases.values())


def test_removes_boilerplate_and_hidden_elements_at_any_depth(frame):
    boilerplate = "<nav>Home</nav><aside>Buy</aside><div class=comments><div>Nice</div>one</div><div hidden><p>Unseen</div>"
    page = f"<form><main><header><h1>Title</h1>Byline</header><p>First{boilerplate}<p>Last</main></form>"
    pages = [(None, "<div>" * depth + page) for depth in (3, 78, 100, 5000)]
    assert extract_texts(frame, pages) == ["Title\n\nFirst\n\nLast"] * 4


def test_deeply_nested_end_tag_closes_matching_element(frame):
    layout = f"<div {{}}>{'<div>' * 100}Deep{'</div>' * 100}Still inside</div><p>Text"
    assert (
        extract_texts(
            frame, [(None, layout.format(attr)) for attr in ("hidden", "class=sidebar")]
        )
        == ["Text"] * 2
    )


def test_random_markup_yields_subsequence_of_page_words(frame):
    rng = random.Random(0)
    tags = "a article b br div form h1 h2 header li main p script section span table td th tr ul x-ad".split()
    attrs = [
        "",
        "",
        "",
        " class=ad",
        " class=post",
        " class=c",
        " class=header",
        " hidden",
        " href=/",
    ]

    def make_random_fragment(position):
        tag = rng.choice(tags)
        return rng.choice(
            [f"<{tag}{rng.choice(attrs)}>", f"<{tag}>", f"</{tag}>", f" {position} "]
        )

    pages_by_host = {
        host: ["".join(map(make_random_fragment, range(80))) for _ in range(4)]
        for host in range(300)
    }
    for texts in extract_texts_by_host(frame, pages_by_host).values():
        for positions in (list(map(int, text.split())) for text in texts):
            assert positions == sorted(set(positions))


def test_simple_tree_matching_agrees_with_brute_force():
    rng = random.Random(0)

    def make_random_tree(depth):
        children = [
            make_random_tree(depth - 1) for _ in range(rng.randrange(5) if depth else 0)
        ]
        return Slot(
            rng.choice("dp"),
            frozenset(rng.sample("xy", rng.randrange(3))),
            children=children,
        )

    def can_match(left, right):
        return left.tag == right.tag and (
            left.names & right.names or not left.names | right.names
        )

    def compute_max_weight(left, right):
        child_weights = {
            (a, b): compute_max_weight(a, b) if can_match(a, b) else 0
            for a in left.children
            for b in right.children
        }
        pairings = (
            zip(left_children, right_children, strict=True)
            for size in range(5)
            for left_children in combinations(left.children, size)
            for right_children in combinations(right.children, size)
        )
        return (
            1
            + (left.names == right.names)
            + max(sum(map(child_weights.get, pairing)) for pairing in pairings)
        )

    for left, right in ((make_random_tree(3), make_random_tree(3)) for _ in range(500)):
        weight, matches = match(left, right)
        assert (
            weight
            == compute_max_weight(left, right)
            == sum(
                1 + (left_node.names == right_node.names)
                for right_node, left_node in matches.items()
            )
        )
        for right_node, left_node in matches.items():
            positions = [
                left_node.children.index(matches[child])
                for child in right_node.children
                if child in matches
            ]
            assert positions == sorted(set(positions))


@pytest.mark.parametrize(
    "side_names",
    [side_parts.SIDE_NAMES, frozenset()],
    ids=["with_side_words", "without"],
)
def test_query_extracts_article_from_every_stored_page(
    spark, tables_folder, stored_pages, monkeypatch, side_names
):
    monkeypatch.setattr(side_parts, "SIDE_NAMES", side_names)
    expected = {}
    for page_id, url, page in stored_pages:
        blocks = re.split("<p>|<h1>", re.search("(?s)<article>(.*)</article>", page)[1])
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        text = "\n\n".join(filter(None, texts))
        expected[page_id] = (url, text, len(text))
    assert (
        collect_by_id(
            queries.page_texts(spark, tables_folder),
            "url",
            "text",
            "n_chars",
            key="page_id",
        )
        == expected
    )
