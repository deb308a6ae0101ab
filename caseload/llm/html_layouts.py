"""Generate synthetic pages with known main text to train the default extraction model.

Each page randomizes its regions, their order and nesting, and their markup: semantic tags, custom
elements, descriptive or meaningless names, or none at all. As on real sites, some names are
misleading: an article body may be "has-comments" and one of its sections "social-life". The text is
random letters so that the model cannot learn from it, and boilerplate often exceeds the main text.
"""

import random
from collections.abc import Iterator

# Typical class names for each region type, most common first.
_CLASS_NAMES = {
    "article": "article content post entry main story text body prose",
    "header": "header masthead banner logo topbar",
    "footer": "footer foot copyright bottom legal contentinfo colophon",
    "menu": "nav menu navigation breadcrumb navbar pagination toolbar skip",
    "sidebar": "sidebar related widget aside recommended popular trending teaser rail side",
    "form": "newsletter form subscribe search signup login",
    "notice": "cookie notice consent banner alert modal popup gdpr disclaimer overlay paywall",
    "advert": "ad advert ads sponsored promo advertisement sponsor adsbygoogle",
    "comments": "comments comment replies respond disqus reply feedback discussion",
    "sharing": "share social tags byline sharing follow",
    "layout": "wrapper inner container row col block box grid page site item wide bar list area",
    "phrase": "highlight link term note date name emphasis caps lead intro quote",
}
_BOILERPLATE_KINDS = [
    kind for kind in _CLASS_NAMES if kind not in ("article", "layout", "phrase")
]
_MODIFIER_TEMPLATES = (
    "{} {} has-{} with-{} no-{} {}-enabled {}-free tag-{} category-{}".split()
)
_SEMANTIC_TAGS = {
    "header": "header",
    "footer": "footer",
    "menu": "nav",
    "sidebar": "aside",
    "form": "form",
    "notice": "dialog",
    "comments": "section",
}
_WORDS = "".join(random.Random(0).choices("bdeiklmnorstu   ", k=60_000)).split()


class _PageGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.semantic = self.pick([0.0, 0.0, 0.5, 1.0, 1.0])
        self.named = self.pick([0.0, 0.6, 1.0, 1.0, 1.0])
        self.noisy, self.custom = self.pick([0.0, 0.1, 0.5]), self.pick([0.0, 0.0, 0.6])
        self.paragraph = self.pick(["p", "p", "p", "p", "div"])
        self.sentences = self.pick([1, 3, 8, 8, 8])
        self.main_text: list[str] = []

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def some(self, min_count: int, max_count: int) -> range:
        return range(self.random.randint(min_count, max_count))

    def words(self, min_words: int, max_words: int) -> str:
        start = self.random.randrange(len(_WORDS) - max_words)
        return " ".join(_WORDS[start : start + len(self.some(min_words, max_words))])

    def prose(self, max_sentences: int) -> str:
        return " ".join(
            self.words(1, 16) + self.pick(".,.") for _ in self.some(1, max_sentences)
        )

    def word_for(self, kind: str) -> str:
        names = _CLASS_NAMES[kind].split()
        return names[int(len(names) * self.random.random() ** 1.5)]

    def meaningless(self) -> str:
        letters = "".join(self.random.choices("acfghjpqvwxz", k=6))
        return self.pick([self.word_for("layout"), letters])

    def telling(self, kind: str) -> str:
        name = self.word_for(kind)
        affix = self.pick([self.word_for("article"), self.meaningless()])
        variants = [
            f"{affix}-{name}",
            f"{name}-{affix}",
            f"{name} {self.word_for(kind)}",
        ]
        return self.pick(
            [name] * 3 + variants + [name + self.meaningless()] * (len(name) > 4)
        )

    def misleading(self, templates: list[str] = _MODIFIER_TEMPLATES) -> str:
        name = self.pick(_CLASS_NAMES[self.pick(_BOILERPLATE_KINDS)].split())
        name += self.pick(["", "", self.meaningless(), f"-{self.meaningless()}"])
        return self.pick(templates).format(name)

    def element(self, tag: str, name: str, inner_html: str) -> str:
        name = name or (self.meaningless() if self.chance(self.noisy) else "")
        if name and tag == "div" and self.chance(self.custom):
            tag = f"{self.meaningless()}-{self.pick([name.split()[0], self.meaningless()])}"
            name = "" if name in tag and self.chance(0.5) else name
            return f'<hr><{tag} class="{name}">{inner_html}</{tag}><hr>'
        attribute = f' {self.pick(["class", "class", "id"])}="{name}"' if name else ""
        return f"<{tag}{attribute}>{inner_html}</{tag}>"

    def link(self, max_words: int = 3) -> str:
        return f"<a>{self.words(1, max_words)}</a>"

    def links(self, max_words: int = 3) -> str:
        if self.chance(0.3):
            return " ".join(self.link(max_words) for _ in self.some(2, 6))
        return f"<ul>{''.join(f'<li>{self.link(max_words)}' for _ in self.some(2, 6))}</ul>"

    def region(self, kind: str, inner_html: str, force_marker: bool = False) -> str:
        tag = _SEMANTIC_TAGS.get(kind, "div") if self.chance(self.semantic) else "div"
        tag = "section" if tag == "div" and self.chance(0.1 * self.semantic) else tag
        is_generic = tag in ("div", "section")
        has_name = self.chance(
            (1.0 if force_marker else self.named) if is_generic else 0.4 * self.named
        )
        inner_html = (
            self.element("div", "", inner_html) if self.chance(0.1) else inner_html
        )
        return self.element(tag, self.telling(kind) if has_name else "", inner_html)

    def blurb(self, max_sentences: int = 3) -> str:
        text = self.prose(max_sentences) + (
            f" {self.link()}" if self.chance(0.3) else ""
        )
        return f"<p>{text}</p>" if self.chance(0.5) else text

    def clutter(self, kind: str, force_marker: bool = False) -> str:
        level = self.pick("234")
        heading = f"<h{level}>{self.words(1, 3)}</h{level}>" if self.chance(0.5) else ""
        if kind == "header":
            title_tag = self.pick(["h1", "div", "div", "p"])
            inner_html = f"<{title_tag}>{self.pick([self.link(), self.words(1, 4)])}</{title_tag}>"
            inner_html += self.blurb(1) * self.chance(0.4) + self.optional(menu=0.6)
        elif kind in ("menu", "sharing"):
            use_links = kind == "menu" or not force_marker or self.chance(0.7)
            inner_html = self.links() if use_links else self.words(2, 6)
        elif kind == "sidebar":
            widgets = [
                self.links(9),
                self.blurb(5),
                self.teasers(),
                self.clutter("advert"),
            ]
            inner_html = heading + "".join(
                self.random.sample(widgets, len(self.some(1, 2)))
            )
        elif kind == "form":
            inner_html = heading + self.blurb(2)
            inner_html += f"<input><button>{self.words(1, 2)}</button>" * self.chance(
                0.8
            )
        elif kind == "comments":
            inner_html = heading + self.comments()
        else:
            inner_html = self.blurb(4) + self.blurb() * self.chance(0.2)
            inner_html += self.links() * self.chance(0.5) if kind == "footer" else ""
            button = f"<button>{self.words(1, 2)}</button>"
            inner_html += button * (kind == "notice" and self.chance(0.5))
        return self.region(kind, inner_html, force_marker)

    def inline_clutter(self) -> str:
        name = self.telling(
            self.pick(["advert"] * 3 + ["notice", "sharing", "comments"])
        )
        return self.element(
            self.pick(["span", "ins", "a", "small", "x-box"]), name, self.prose(2)
        )

    def teasers(self) -> str:
        tag = "article" if self.chance(0.3 * self.semantic) else "div"
        return "".join(
            f"<{tag}><h4>{self.link(8)}</h4>{self.blurb(2)}</{tag}>"
            for _ in self.some(2, 3)
        )

    def comments(self) -> str:
        """Generate comments, ranging from one short comment to a thread longer than the article."""
        if self.chance(0.25):
            return self.pick(["{}", "<p>{}</p>"]).format(
                self.words(1, self.pick([3, 20]))
            )
        if self.chance(0.45):
            indices = self.some(1, self.pick([2, 3, 12]))
            return "".join(
                f"<p>{self.prose(self.pick([1, 3, 8]))}</p>" for _ in indices
            )
        tag = (
            "article" if self.chance(0.3 * self.semantic) else self.pick(["div", "li"])
        )
        name = self.word_for("comments") if self.chance(0.6 * self.named) else ""
        make_author = self.pick([self.link, lambda: self.words(1, 3)])
        return "".join(
            f'<{tag} class="{name}"><div>{make_author()}</div><p>{self.prose(7)}</p></{tag}>'
            for _ in self.some(1, 5)
        )

    def line(self, text: str) -> str:
        """Record a line of main text and render it, possibly with inline markup or boilerplate."""
        self.main_text.append(text)
        words, rand = text.split(), self.random.random()
        pos = self.random.randrange(len(words))
        if rand < 0.1 and len(words) > 2:
            words[pos] = f"<a>{words[pos]}</a>"
        elif rand < 0.1 + 0.3 * self.noisy:
            name = self.pick([self.word_for("phrase"), self.meaningless()])
            tag = self.pick(["span", "span", "em", "a", "time", "x-term"])
            end = pos + self.pick([1, 4, 40])
            words[pos:end] = [self.element(tag, name, " ".join(words[pos:end]))]
        elif rand > 1 - 0.03 * self.named:
            words.insert(pos + self.chance(0.5), self.inline_clutter())
        return " ".join(words)

    def kept(self, tag: str, *lines: str) -> str:
        name = self.word_for("phrase") if self.chance(0.2 * self.noisy) else ""
        if tag in ("h2", "h3") and self.chance(0.15):
            name = self.misleading(["{}"])
        inner_html = "<br>".join(map(self.line, lines))
        if tag == "p" and self.chance(0.02 * self.named):
            # Simulate an unclosed paragraph, which absorbs the inline elements that follow it.
            inner_html += f"<br>{self.inline_clutter()}"
        return self.element(tag, name, inner_html)

    def article_block(self, use_markers: bool) -> str:
        rand = self.random.random()
        if rand < 0.52:
            return self.kept(
                self.paragraph, self.prose(self.sentences * self.pick([1, 1, 1, 4]))
            )
        if rand < 0.60:
            return self.kept(self.paragraph, self.words(1, self.pick([2, 80])))
        if rand < 0.66:
            return self.kept(self.pick(["h2", "h3"]), self.words(1, 8))
        if rand < 0.70:
            items = (self.kept("li", self.words(2, 14)) for _ in self.some(2, 4))
            return f"<ul>{''.join(items)}</ul>"
        if rand < 0.72:
            return f"<blockquote>{self.kept('p', self.prose(3))}</blockquote>"
        if rand < 0.735:
            rows = (
                "".join(self.kept("td", self.words(1, 4)) for _ in range(3))
                for _ in range(2)
            )
            return f"<table>{''.join(f'<tr>{row}</tr>' for row in rows)}</table>"
        if rand < 0.755:
            return f"<figure><img>{self.kept('figcaption', self.words(3, 12))}</figure>"
        if rand < 0.765:
            code = self.words(2, 20)
            comment = self.words(2, 8)
            self.main_text.append(f"{code} {comment}")
            return (
                f"<pre>{code} {self.element('span', self.misleading(), comment)}</pre>"
            )
        if rand < 0.85:
            lines = [self.prose(self.sentences) for _ in self.some(1, 4)]
            if self.chance(0.25):
                return f"<br>{'<br>'.join(map(self.line, lines))}<br>"
            return self.kept(self.paragraph, *lines)
        if use_markers and rand < 0.88:
            return f"<br>{self.inline_clutter()}<br>"
        kinds = ["advert", "advert", "sidebar", "sharing", "form", "notice"]
        return self.clutter(
            self.pick(kinds if use_markers else ["sharing"]), use_markers
        )

    def blocks(self, min_blocks: int, max_blocks: int, use_markers: bool) -> str:
        first = self.kept(
            self.paragraph, *(self.prose(self.sentences) for _ in self.some(1, 2))
        )
        return first + "".join(
            self.article_block(use_markers) for _ in self.some(min_blocks, max_blocks)
        )

    def section(self, use_markers: bool) -> str:
        """Generate an article section whose id mimics a heading slug and may be misleading."""
        heading = self.kept("h2", self.words(1, 4)) if self.chance(0.75) else ""
        rare_names = _CLASS_NAMES[self.pick(_BOILERPLATE_KINDS)].split()[2:]
        slug = self.pick(["", self.meaningless(), *[self.pick(rare_names)] * 4])
        slug += f"-{self.meaningless()}" * (bool(slug) and self.chance(0.5))
        tag = self.pick(["section"] * 3 + ["div"] * bool(heading))
        return f'<{tag} id="{slug}">{heading}{self.blocks(0, 2, use_markers)}</{tag}>'

    def body_name(self, probability: float) -> str:
        names = [self.telling("article")] * self.chance(probability * self.named)
        return " ".join(names + [self.misleading()] * self.chance(0.35 * self.named))

    def article(self) -> str:
        tag = (
            self.pick(["article", "article", "main"])
            if self.chance(self.semantic)
            else "div"
        )
        name = self.body_name(0.8)
        use_markers = bool(self.semantic or self.named)
        title = ""
        name = "" if tag != "div" and self.chance(0.4) else name
        if self.chance(0.9):
            title = self.kept(self.pick(["h1"] * 12 + ["h2"]), self.words(1, 12))
        if title and (tag != "div" or name) and self.chance(0.15):
            title = self.region("header", title)
        if use_markers and self.chance(0.15):
            title += self.clutter(
                self.pick(["sharing", "advert", "notice"]), use_markers
            )
        max_blocks = self.pick(
            [0, 2, 4, 10, 20] if tag != "div" or name else [4, 8, 16]
        )
        if self.chance(0.25):
            body = self.blocks(0, 2, use_markers) if self.chance(0.6) else ""
            body += "".join(self.section(use_markers) for _ in self.some(1, 4))
        elif title and self.chance(0.2 * self.named):
            # Everything after the headline is article content, regardless of the wrapper's name.
            wrapper_name = self.pick(
                [self.misleading(), self.telling(self.pick(_BOILERPLATE_KINDS))]
            )
            body = self.element(
                "div",
                wrapper_name,
                self.blocks(0, self.pick([0, 1, 3, 8]), use_markers),
            )
        else:
            title += (
                self.kept("p", self.prose(2))
                if max_blocks > 4 and self.chance(0.3)
                else ""
            )
            body = self.blocks(max_blocks // 3, max_blocks, use_markers)
        if self.chance(0.3):
            # After a lead paragraph, a body with only a misleading name would be indistinguishable
            # from boilerplate.
            body_name = self.body_name(2.0 if title.endswith("</p>") else 0.6)
            body = self.element(self.pick(["div"] * 3 + ["section"]), body_name, body)
        trailing_kinds = (
            "advert",
            "sharing",
            "footer",
            "notice",
            "comments",
            "comments",
        )
        body += "".join(
            self.clutter(kind, True)
            for kind in trailing_kinds
            if use_markers and self.chance(0.12)
        )
        return self.element(tag, name, title + body)

    def optional(self, **probabilities: float) -> str:
        return "".join(
            self.clutter(kind)
            for kind, prob in probabilities.items()
            if self.chance(prob)
        )

    def html(self) -> str:
        if self.chance(0.03):
            return self.clutter("menu") + self.optional(form=0.3, footer=0.3)
        if self.chance(0.05):
            return self.article()
        content = self.optional(menu=0.15, advert=0.2) + self.article()
        content += self.optional(sharing=0.2, comments=0.4, form=0.2, sidebar=0.15)
        if self.chance(0.4):
            tag = "main" if self.chance(0.5 * self.semantic) else "div"
            content = self.element(tag, self.body_name(0.5), content)
        content = (
            self.optional(sidebar=0.2)
            + content
            + self.optional(sidebar=0.35, advert=0.2)
        )
        if self.chance(0.3):
            content = self.element("div", self.body_name(0.3), content)
        elif self.chance(0.05):
            footer = self.clutter("footer")
            content = (
                f"<table><tr><td>{self.links()}<td>{content}<tr><td>{footer}</table>"
            )
        body = self.optional(notice=0.3, header=0.5, menu=0.6, advert=0.3) + content
        body += self.optional(form=0.15, footer=0.9, notice=0.15)
        body += self.words(1, 5) * self.chance(0.05)
        body = body.replace("</p>", "<br>") if self.chance(0.3) else body
        outer_tag = self.pick(["body"] * 15 + ["div"] * 4 + ["form"])
        return f"<html><{outer_tag}>{body}</{outer_tag}></html>"


def generate_synthetic_pages(
    num_pages: int, first_seed: int = 0
) -> Iterator[tuple[str, str]]:
    """Yield `num_pages` deterministic (HTML, main text) pairs."""
    for seed in range(first_seed, first_seed + num_pages):
        generator = _PageGenerator(seed)
        yield generator.html(), "\n".join(generator.main_text)
