"""Column functions that tell the writing and the language of a text: scripts, and words of English or another language."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Frequent words of English that are no frequent words of the languages below.
ENGLISH = ("the and that with this it but from they have not you were which my she his would be are than been what who when there "
           "their one your will about should could very much more like how where every because did")
# Frequent words, without accents, of other languages in Latin letters; none of them is a frequent word of English.
OTHERS = {
    "Spanish": "que el la los las una por con para muy pero es del como mas",
    "French": "le les des une est et pas dans pour qui avec mais tres sur",
    "German": "der das und ist nicht ein eine ich zu mit den sich auch fur",
    "Italian": "il che di non una per sono della ma piu gli questo anche",
    "Portuguese": "um uma os nao com mais muito ele foi filme ao mas e",
    "Dutch": "het een van niet dat ik zijn maar voor ook naar heel",
    "Polish": "nie sie jest ze na z o ale jak film tak bardzo lecz",
    "Czech": "se je ze byl ale jsem jako pro jsou ktery velmi",
    "Swedish": "och att det som en ar inte jag av till den har",
    "Turkish": "bir ve bu cok icin ama daha gibi ne kadar degil film",
}
_CJK = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsHangul}\p{IsBopomofo}"


def _accents() -> tuple[str, str]:
    """Accented Latin letters and the plain letter of each."""
    pairs = [(chr(c), unicodedata.normalize("NFD", chr(c))[0]) for c in range(0xC0, 0x250)]
    pairs = [(a, b) for a, b in pairs if a != b and b.isascii()] + [("ł", "l"), ("Ł", "L"), ("ı", "i")]
    return "".join(a for a, _ in pairs), "".join(b for _, b in pairs)


def _words(listed: str) -> Column:
    return F.lit(rf"(?<![\p{{L}}'])(?:{'|'.join(sorted(set(listed.split())))})(?!\p{{L}})")


def mixed_script(spark: SparkSession, text: Column) -> Column:
    """Whether a text has letters of two or more scripts, even one letter. Chinese, Japanese and Korean writing count as one script; signs that scripts share count as none."""
    names = spark.sparkContext._jvm.java.lang.Class.forName("java.lang.Character$UnicodeScript").getEnumConstants()
    scripts = [str(n) for n in names if str(n) not in ("COMMON", "INHERITED", "UNKNOWN", "HAN", "HIRAGANA", "KATAKANA", "HANGUL", "BOPOMOFO")]
    letters = F.regexp_replace(text, r"[\P{L}\p{IsCommon}\p{IsInherited}]+", "")
    one = "|".join([f"[{_CJK}]*+"] + [rf"\p{{Is{s}}}*+" for s in scripts])
    return F.coalesce(~letters.rlike(f"^(?:{one})$"), F.lit(False))


def mostly_foreign(text: Column) -> Column:
    """Whether most words of a text are of another language than English.

    Words in other than Latin letters are foreign, two characters of Chinese, Japanese or Korean making a word. Words in Latin letters are shared
    out by the frequent words of English and of other languages among them, so names and invented words don't count. Without any sign, a text isn't foreign.
    """
    plain = F.translate(F.lower(F.regexp_replace(text, r"\p{M}+", "")), *_accents())
    latin = F.regexp_count(plain, F.lit(r"(?<!\p{L})\p{IsLatin}+(?!\p{L})"))
    outside = F.regexp_count(text, F.lit(rf"(?<![\p{{L}}\p{{M}}])(?:(?![\p{{IsLatin}}{_CJK}])[\p{{L}}\p{{M}}])+(?!\p{{L}})")) + F.regexp_count(text, F.lit(f"[{_CJK}]")) / 2
    english, other = F.regexp_count(plain, _words(ENGLISH)), F.regexp_count(plain, _words(" ".join(OTHERS.values())))
    balance = F.when(english + other > 0, latin * (other - english) / (english + other)).otherwise(0.0)
    return F.coalesce(outside + balance > 0, F.lit(False))
