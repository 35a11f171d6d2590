"""Find documents that are a known licence text, by a digest of its canonical form.

Licence texts differ in case, punctuation, line breaks, copyright lines and a few
spellings. Those are normalised away, and the digest of what remains is joined to
the digests of known licences. Whole texts are compared: a document that merely
quotes or names a licence is none.
"""

from __future__ import annotations

import re
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Words that licence texts use interchangeably, and the form that stands for them.
SPELLINGS = {
    "acknowledgement": "acknowledgment", "analogue": "analog", "analyse": "analyze", "artefact": "artifact",
    "authorisation": "authorization", "authorised": "authorized", "calibre": "caliber", "cancelled": "canceled",
    "capitalisations": "capitalizations", "catalogue": "catalog", "categorise": "categorize", "centre": "center",
    "emphasised": "emphasized", "favour": "favor", "favourite": "favorite", "fulfil": "fulfill", "fulfilment": "fulfillment",
    "https": "http",
    "initialise": "initialize", "judgement": "judgment", "labelling": "labeling", "labour": "labor", "licence": "license",
    "maximise": "maximize", "modelled": "modeled", "modelling": "modeling", "noncommercial": "non commercial",
    "offence": "offense", "optimise": "optimize", "organisation": "organization", "organise": "organize",
    "practise": "practice", "programme": "program", "realise": "realize", "recognise": "recognize",
    "signalling": "signaling", "sublicence": "sublicense", "utilisation": "utilization", "whilst": "while", "wilful": "willful",
}

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted"""
_ISC_NOTICE = ", provided that the above copyright notice and this permission notice appear in all copies"
_ISC_REST = """. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING
ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE."""

ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held
liable for any damages arising from the use of this software.
Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and
redistribute it freely, subject to the following restrictions:
1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If you use
this software in a product, an acknowledgment in the product documentation would be appreciated but is not required.
2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software.
3. This notice may not be removed or altered from any source distribution."""

#: Short licence texts without title and copyright line; the folder ``licenses`` holds the longer ones, a file for each.
#: Callers with a larger collection pass their own table.
KNOWN = {"MIT": MIT, "ISC": _ISC_GRANT + _ISC_NOTICE + _ISC_REST, "0BSD": _ISC_GRANT + _ISC_REST, "Zlib": ZLIB}
#: Title lines that may stand before a text, with or without a short name in brackets.
TITLES = r"""(?:the )?(?:mit|isc|zlib|(?:new |modified |revised |simplified )?bsd(?: (?:zero|two|three|[023])[- ]clause)?(?: "\w+")?) licen[sc]e""" \
    r"(?:[ \t]*\([^()\n]{1,40}\))?"
#: Copyright lines anywhere in a text have a sign, a year or a placeholder; a lettered clause (c) is none.
COPYRIGHT = r"(?:copyright[ \t:]*(?:\(c\)|[©\d\[{<])|\(c\)[ \t]*(?:copyright|\d{4})|©)[^\n]*"
#: Above the text, a line that starts with the word or the sign is enough.
HEADING = r"\G[^\p{L}\p{N}]*(?:copyright\b|\(c\)|©)[^\n]*"
#: Places where a licence names its holder, in canonical words, and what stands for every holder.
HOLDERS = {
    r" neither the names? of (?:\S+ ){1,40}?nor the names? of (?:\S+ ){0,4}?contributors ": " neither the name of the holder nor the names of its contributors ",
    r" software is provided by (?:\S+ ){1,20}?as is and any express ": " software is provided by the holder as is and any express ",
    r" as is and (?:\S+ ){1,20}?disclaims? all warranties ": " as is and the holder disclaims all warranties ",
    r" in no event shall (?:\S+ ){1,20}?be liable for any (direct|special) ": " in no event shall the holder be liable for any $1 ",
}
#: The publisher's postal addresses in the GNU licences, by year of the copy.
ADDRESSES = ["51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA", "51 Franklin St, Fifth Floor, Boston, MA 02110-1301 USA",
             "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA", "59 Temple Place - Suite 330, Boston, MA 02111-1307, USA",
             "675 Mass Ave, Cambridge, MA 02139, USA"]
_ADDRESS = re.compile(r"(?:51\s+Franklin\s+St(?:reet)?|59\s+Temple\s+Place|675\s+Mass\s+Ave)\b.{1,60}?\bUSA", re.DOTALL)
_END = "END OF TERMS AND CONDITIONS"


def canonical(text: Column) -> Column:
    """A text in lower case, without copyright and title lines, punctuation, repeated white space and holders' names, in one spelling."""
    lines = F.regexp_replace(F.lower(text), rf"(?m)^[^\p{{L}}\p{{N}}\n]*(?:{COPYRIGHT}|all rights reserved\W*|{TITLES}\W*)$|{HEADING}", " ")
    words = F.concat(F.lit(" "), F.trim(F.regexp_replace(lines, r"[^\p{L}\p{N}]+", " ")), F.lit(" "))
    for spelling, standard in SPELLINGS.items():
        words = F.replace(words, F.lit(f" {spelling} "), F.lit(f" {standard} "))
    for named, standard in HOLDERS.items():
        words = F.regexp_replace(words, named, standard)
    return F.trim(words)


def digest(text: Column) -> Column:
    """SHA-256 of the canonical form; null for a text without words."""
    words = canonical(text)
    return F.when(words != "", F.sha2(words, 256))


def _forms(text: str) -> set[str]:
    """The forms in which a text is handed on: with and without its appendix and clause numbers, and with each postal address."""
    body, end, _ = text.partition(_END)
    forms = {text, body, body + end}
    if len(text) < 3000:
        forms |= {re.sub(r"(?m)^\s*\d\.\s", "", form) for form in forms}
    return forms | {_ADDRESS.sub(address, form) for form in forms for address in ADDRESSES}


def known_licenses(spark: SparkSession) -> DataFrame:
    """(license, text): the licences in ``KNOWN`` and in the folder ``licenses``, in all their forms."""
    files = resources.files("tallyline.llm").joinpath("licenses").iterdir()
    texts = KNOWN | {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in files if f.name.endswith(".txt")}
    return spark.createDataFrame(sorted((name, form) for name, text in texts.items() for form in _forms(text)), "license string, text string")


def scan_licenses(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, digest, license), one row per document; license is null unless the whole text is a known licence.

    ``known`` has columns ``license`` and ``text``; of licences with one
    canonical form the first by name counts. Missing texts and texts without
    words have no digest. Repeated rows are matched alike.
    """
    names = known.select(digest(F.col("text")).alias("digest"), "license").where("digest is not null") \
        .groupBy("digest").agg(F.min("license").alias("license"))
    return docs.select(F.col(id_col).alias("doc_id"), digest(F.col(text_col)).alias("digest")) \
        .join(names, "digest", "left").select("doc_id", "digest", "license")
