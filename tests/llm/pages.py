"""Synthetic web pages in a range of layouts, each with its ground-truth main text."""

from __future__ import annotations

import random
import re

from tests.llm.support import generate_words

# Page templates around {article}. {junk} is a boilerplate sentence or label; {links} is a link list.
# A split article has a {headline} and several containers, each with a {part} or a {paragraph}.
TRAINING_LAYOUTS = {
    "semantic": """<header><h2>{junk}</h2><nav>{links}</nav></header><main><article>{article}
        <footer>{junk}</footer></article><section id=comments><article><p>{junk} {junk}</article>
        <form><p>{junk}<textarea>{junk}</textarea></form></section></main>
        <aside><p>{junk}</aside>""",
    "named": """<div class=cookieBanner><p>{junk}</div><div class="page has-sidebar"><div id=menu>
        {links}</div><div class=post-body>{article}<div class=ad-slot>{junk}</div></div>
        <div class=sidebar><p>{junk}{links}</div><ol class=comment-list><li><p>{junk}</ol></div>""",
    "unmarked comments": """{links}<div>{article}<div><div><b>Ann</b><p>{junk} {junk}</p></div>
        <div><b>Ben</b><p>{junk}</p></div></div></div><div>{junk}</div>""",
    "labelled comments": """<div class=a>{links}</div><div class=b>{article}
        <div><h3>2 Comments</h3><p>{junk} {junk}<p>{junk}</div></div>""",
    "anonymous": """<div class=c1><div>{links}</div><div>{junk}</div></div><div class=c2>
        <div class=c3>{article}</div><div class=c4><h3>More</h3>{links}<p>{junk}</p></div></div>
        <div class=c5><p>{junk}</p>{links}</div>""",
    "table": """<form><table><tr><td colspan=2>{links}<tr><td>{links}<td>{article}
        <tr><td>{junk}</table></form>""",
    "links inside": "<article>{links}{article}<div>{links}</div></article><p>{junk}",
    "read more": """<div>{junk}</div><article>{article}<div><div><p><a href=x>{junk}</a>
        <p><a href=x>{junk}</a><p><a href=x>{junk}</a><p><a href=x>{junk}</a></article>""",
    "bare": "{article}",
    "plain last line": "<div>{article}</div><div><p>{junk}</p></div>",
    "one bare line": "{links}<div>{text}</div>",
    "text alone": "{text}",
    "brief": "<div>{links}</div><div>{headline}<p>{text}</div><footer>{junk}</footer>",
    "about box": "<div>{article}</div><div><h3>About</h3><p>{junk} {junk}</p>{links}</div>",
    "many teasers": "<main><article>{article}</article><div>{teasers}</div></main>",
    "paragraph menus": "<div>{menu}</div><div>{article}</div><div>{menu}</div>",
    "long thread": "<div>{article}</div><div>{thread}</div>",
    "thread inside": "<main><div>{article}<div>{thread}</div></div></main>",
    "cards": """<div><div><p>{junk} {junk}</div><div>{article}</div><div><div><p>{junk} {junk}</div>
        <div><p>{junk}</div><div><p>{junk} {junk}</div></div></div>""",
    "cards in content": """<div id=content><div><p>{junk} {junk}</div><div>{article}</div><section>
        <div><p>{junk} {junk}</div><div><p>{junk}<p>{junk}</div><div><p>{junk}</div></section>""",
    "lead apart": """{links}<div>{headline}<p>{lead}</p></div><div>{part}</div>
        <div><p>{junk}</p>{links}</div>""",
    "plain parts": """<nav>{links}</nav><main>{headline}<div>{part}</div><div>{part}</div>
        <div>{part}</div></main><div><p>{junk}</div>""",
    "unlike parts": """<div>{junk}{links}</div><div class=a>{article}</div>
        <div class=ad>{junk}</div><section class=b>{part}</section>
        <div class=c><div>{part}</div></div><footer><p>{junk} {junk}</footer>""",
    "headline apart": """<div><p>{junk}</p>{links}</div><div>{headline}<p>{text}</div>
        <div class=a>{part}</div><div class=b>{part}</div><div>{thread}</div>""",
    "wrapped parts": """<div>{headline}<p>{lead}</div><div><div class=a>{part}{part}</div>
        <div class=b>{part}{part}</div></div><div>{junk}</div>""",
    "short parts": """<div>{headline}<div class=a><p>{text}</div><div class=b>{part}</div>
        <div class=c><h2>{words}</h2></div><div class=d>{part}</div><div class=e><p>{text}</div>
        </div><div><p>{junk}</p></div>""",
    "parts in content": """<div id=content><div>{article}</div><div><div>{part}</div></div>
        <div class=a>{paragraph}</div></div><div><p>{junk}</p></div>""",
    "short end in main": """<main><div>{article}</div><section>{part}</section><div><p>{text}</div>
        </main><div>{junk}</div>""",
    "bare last line": """<div><div>{headline}<p>{text}</div><div class=a>{part}</div>
        <div class=b>{part}</div><div>{junk}</div></div>""",
    "short lines apart": """<div>{headline}<p>{lead}</div>
        <div><p>{source}<p>{source}<p>{source}</div><div><p>{junk}{links}<p>{junk}</div>""",
    "boxed paragraphs": """<div>{headline}<p>{lead}</div><div><div>{paragraph}</div>
        <div>{paragraph}</div><div>{paragraph}</div><div>{paragraph}</div></div>""",
    "boxed lines": "<div>{headline}<p>{lead}</div><div>"
    + "<div><p>{text}</div>" * 12
    + "</div>",
    "sibling lines": "{links}<div>{headline}"
    + "<div class=a><p>{text}</div>" * 6
    + "</div>",
    "boxes in article": """<article><div>{article}</div><div><div><p>{text}</div><div>{text}</div>
        <div><p>{source}</div></div></article><div><p>{junk}</div>""",
    "like siblings": """{links}<div class=a>{article}</div><div class=a><p>{source}</div>
        <div class=b><p>{junk}</div>""",
    "line between parts": """<div>{article}</div><div class=a><p>{source}</div>
        <div class=b>{paragraph}<p>{text}</div><div><p>{junk}</div>""",
    "last paragraph apart": "<div>{article}</div><div>{paragraph}</div><div>{junk}{links}</div>",
    "lead before article": """<div>{headline}<p>{text}</div><article>{part}{part}</article>
        <div><p>{junk}</div>""",
    "rest after article": "<article>{article}</article><div>{part}{part}</div><p>{junk}",
    "no headline": "{links}<div>{part}{part}</div><section>{part}{part}</section><div>{junk}</div>",
    "bare parts": """{links}<div>{headline}<p>{lead}</div><div>{lead}<br><br>{text}</div>
        <div><div>{lead}</div><div>{text}</div></div>""",
}
UNSEEN_LAYOUTS = {
    "blog": """<div id=header><h1>{junk}</h1></div><div id=content><div class=entry>{article}
        <div class=share-bar>{links}</div></div><div id=comments><h3>Comments</h3><p>{junk} {junk}
        <p>{junk} {junk}</div></div><div id=footer>{junk}</div>""",
    "teasers": """<nav>{links}</nav><main><article>{article}</article><section><article><h3>
        <a href=x>{junk}</a></h3><p>{junk}</article><article><p>{junk}</article></main>""",
    "roles": """<div role=banner>{junk}</div><div role=dialog><p>{junk}<button>OK</button></div>
        <div role=main>{article}</div><div role=complementary><p>{junk} {junk}</div>
        <div role=contentinfo>{junk}</div>""",
    "sidebar first": """<div><div><p>{junk}</p>{links}<p>{junk}</p></div><div><div>{article}</div>
        </div></div><center>{junk}</center>""",
    "boxes in main": """<main><div><p>{junk}</p></div><div>{article}</div><div><div><p>{junk} {junk}
        </p></div><div><p>{junk} {junk}</p></div></div></main>""",
    "site headline": """<div><h1><a href=/>{junk}</a></h1>{links}</div><div>{article}</div>
        <div><p>{junk}</p><form><label>{junk}</label><input></form></div>""",
    "hero": """<header>{links}</header><section class=hero>{headline}<p>{lead}</section>
        <div class=row><div class=wide>{part}{part}</div><aside><p>{junk}</aside></div>
        <footer>{junk}</footer>""",
    "columns": """<div id=menu>{links}</div><div>{headline}<div class=left>{part}</div>
        <div class=right>{part}</div></div><div id=comments>{thread}</div>""",
    "table rows": """<table><tr><td>{links}<tr><td>{article}<tr><td>{part}<tr><td>{part}
        <tr><td>{junk}</table>""",
    "interrupted": """<main><div>{article}</div><div>{links}</div><section>{part}</section>
        <div class=newsletter><p>{junk}</div><div><div>{part}</div></div></main><p>{junk}""",
}
LAYOUTS = TRAINING_LAYOUTS | UNSEEN_LAYOUTS

# Fragments inserted between an article's paragraphs. Everything except {junk} is main text.
_CONTENT_TEMPLATES = (
    "<p>{text}",
    "<p>{text}</p>",
    "<h2>{words}</h2><p>{text}</p>",
    "<ul><li>{words}<li>{text}</ul>",
    "<blockquote><p>{text}</p></blockquote>",
    "<pre>{words}</pre>",
    "<table><tr><th>{words}<td>{words}<tr><th>{words}<td>{words}</table>",
    "<p>{text}<p><a href=x>{source}</a><p>{text}</p>",
    "<div class=advert><p>{junk}</div>",
    "<div class=promo>{junk} {junk} {junk}</div>",
    "<p class=notice>{junk} {junk}</p>",
    "<aside><p>{junk} {junk}</aside>",
)


def generate_page(layout: str, seed: int) -> tuple[str, str]:
    """Generate a page and return its ``html`` and expected main ``text``."""
    rng, content_blocks = random.Random(seed), []

    def make_sentence(min_words: int, max_words: int) -> str:
        return (
            " ".join(
                generate_words(rng, rng.randint(min_words, max_words))
            ).capitalize()
            + "."
        )

    def make_line() -> str:
        return make_sentence(4, 25) if rng.random() < 0.6 else make_sentence(1, 8)[:-1]

    def record_content(text: str) -> str:
        content_blocks.append(text)
        return text

    def maybe_add_link(text: str) -> str:
        return (
            re.sub(r"^\w+ ", r"<a href=x>\g<0></a>", text)
            if rng.random() < 0.2
            else text
        )

    def expand_part(_: re.Match) -> str:
        return (
            "{paragraph}"
            + "".join(rng.choices(_CONTENT_TEMPLATES, k=rng.randrange(5)))
            + "<p>{text}</p>"
        )

    def make_comment() -> str:
        return f"<div><b>{generate_words(rng, 1)[0]}</b><p>{make_sentence(4, 70)}</p></div>"

    def make_teaser() -> str:
        return f"<div><h3><a href=x>{make_line()}</a></h3><p>{make_sentence(10, 40)}</p></div>"

    renderers = {
        "{headline}": lambda: f"<h1>{record_content(make_sentence(1, 6)[:-1])}</h1>",
        "{paragraph}": lambda: f"<p>{record_content(make_sentence(30, 90))}</p>",
        "{thread}": lambda: "".join(make_comment() for _ in range(rng.randint(2, 6))),
        "{teasers}": lambda: "".join(make_teaser() for _ in range(rng.randint(2, 8))),
        "{menu}": lambda: "".join(
            f"<p><a href=x>{make_line()}</a></p>" for _ in range(20)
        ),
        "{lead}": lambda: record_content(make_sentence(40, 90)),
        "{text}": lambda: maybe_add_link(record_content(make_sentence(1, 60))),
        "{words}": lambda: maybe_add_link(record_content(make_sentence(1, 6)[:-1])),
        "{source}": lambda: record_content(make_line()),
        "{junk}": make_line,
        "{links}": lambda: f"<ul>{''.join(map('<li><a href=x>{}</a>'.format, generate_words(rng, 5)))}</ul>",
    }
    body = "".join(rng.choices(_CONTENT_TEMPLATES, k=rng.randrange(8)))
    article = "<h1>{words}</h1><p>{lead}" + body + "<p>{text}</p>"
    template = re.sub(
        r"\{part\}", expand_part, LAYOUTS[layout].replace("{article}", article)
    )
    html = re.sub(r"\{\w+\}", lambda placeholder: renderers[placeholder[0]](), template)
    return html, "\n\n".join(content_blocks)
