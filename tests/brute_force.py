"""Reference parser for listing pages. Builds a full DOM tree with the standard library's parser."""

from html.parser import HTMLParser

from tests.awkward import IMAGES


class Element:
    def __init__(self, tag, attributes=(), parent=None):
        self.tag = tag
        self.attributes = dict(attributes)
        self.parent = parent
        self.children = []

    def walk(self):
        """Yield `(parent, node)` for every descendant, in document order."""
        for child in self.children:
            yield self, child
            if isinstance(child, Element):
                yield from child.walk()

    def elements(self, tag):
        return [
            node
            for _, node in self.walk()
            if isinstance(node, Element) and node.tag == tag
        ]

    def texts(self, tag):
        return [
            node
            for parent, node in self.walk()
            if isinstance(node, str) and parent.tag == tag
        ]


class TreeBuilder(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.root = self.current = Element("")
        self.feed(html)
        if not self.rawdata.startswith("<"):
            self.close()

    def handle_starttag(self, tag, attributes):
        for implied_end_tag in {
            "td": ("td", "th"),
            "th": ("td", "th"),
            "tr": ("tr",),
        }.get(tag, ()):
            self.handle_endtag(implied_end_tag)
        element = Element(tag, attributes, self.current)
        self.current.children.append(element)
        if tag not in ("br", "img", "meta"):
            self.current = element

    def handle_endtag(self, tag):
        element = self.current
        while element.tag not in (tag, "table", ""):
            element = element.parent
        if element.tag == tag:
            self.current = element.parent

    def handle_data(self, text):
        self.current.children.append(text)


def find_listing_rows(html):
    def is_listing_row(row):
        table = row.parent.parent if row.parent.tag == "tbody" else row.parent
        return (
            table.tag == "table" and table.parent.attributes.get("id") == "companyInfo"
        )

    return [
        row
        for row in TreeBuilder(html or "").root.elements("tr")
        if is_listing_row(row)
    ]


def extract_raw_fields(row):
    """Return the first link text, span text and image source, plus all heading and cell texts."""
    image_urls = [
        image.attributes["src"]
        for image in row.elements("img")
        if "src" in image.attributes
    ]
    first_values = (
        next(iter(values), None)
        for values in (row.texts("a"), row.texts("span"), image_urls)
    )
    return (*first_values, row.texts("h3"), row.texts("td"))


def parse_record(row):
    link_text, market, image_url, headings, cells = extract_raw_fields(row)
    if link_text is None:
        return "no_link"
    if " " not in link_text:
        return "no_code"
    if image_url is None:
        return "no_image"
    file_name = image_url.partition(IMAGES)[2]
    if ".png" not in file_name[1:]:
        return "bad_image_url"
    if len(headings) < 2:
        return "no_sector"
    if len(cells) < 5:
        return "too_few_cells"
    short_name, _, code = link_text.partition(" ")
    label = file_name[: file_name.index(".png", 1)]
    return (
        headings[0],
        short_name,
        code.strip("()"),
        market,
        label,
        headings[1],
        *cells[:5],
    )
