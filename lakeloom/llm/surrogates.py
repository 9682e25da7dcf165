"""Replace personal data by consistent surrogates of the same kind and format.

Every detected value is enciphered within its own format: letters stay
letters of their script and case, vowels stay vowels, digits stay digits, and
card numbers keep a right check digit.  For one key and format the cipher is
one-to-one, so different people stay different and a person keeps one
surrogate in all documents, without any table of values to build or guard.
Known first names move within the list of their script and gender.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# First names by script and gender; a name is replaced by another of its list.
FIRST_NAMES = [names.split() for names in (
    """Alice Anna Carla Clara Elena Emma Eva Julia Laura Lucia Maria Marie Nina Olivia Sara Sofia Jennifer Mary
    Patricia Linda Elizabeth Barbara Susan Jessica Sarah Karen Lisa Nancy Betty Sandra Margaret Ashley
    Kimberly Emily Donna Michelle Carol Amanda Melissa Deborah Stephanie Rebecca Sharon Cynthia Kathleen Amy
    Angela Shirley Brenda Pamela Nicole Samantha Katherine Catherine Christine Christina Rachel Carolyn Janet
    Heather Diane Julie Joyce Kelly Joan Evelyn Hannah Megan Andrea Jacqueline Martha Teresa Sophie Sophia
    Isabella Isabel Camille Chloe Manon Claire Nathalie Isabelle Valerie Monique Brigitte Petra Sabine Ursula
    Monika Claudia Heike Katrin Anja Greta Lena Johanna Carmen Ana Marta Pilar Beatriz Rosa Lucía María Giulia
    Chiara Francesca Paola Ingrid Astrid Agnieszka Katarzyna Magdalena Fatima Aisha Priya Yuki Amélie Hélène
    Zoé Fatma Ayşe""",
    """Adam Alex Carlos David Felix Hugo James Jan John Lucas Marco Martin Paul Peter Robert Thomas Michael William
    Richard Joseph Charles Christopher Daniel Matthew Anthony Mark Donald Steven Stephen Andrew Kenneth Joshua
    Kevin Brian George Timothy Ronald Edward Jason Jeffrey Ryan Jacob Gary Nicholas Eric Jonathan Larry Justin
    Scott Brandon Benjamin Samuel Gregory Alexander Patrick Jack Dennis Jerry Tyler Aaron Henry Douglas Nathan
    Zachary Kyle Walter Ethan Noah Liam Oliver Simon Philip Pierre Michel Philippe Nicolas Antoine Julien
    Laurent Olivier François Jacques Louis Hans Klaus Jürgen Wolfgang Stefan Andreas Matthias Markus Sebastian
    Tobias Florian Jonas Lukas Karl Heinz Uwe Juan José Jose Luis Miguel Javier Antonio Manuel Pedro Pablo
    Diego Fernando Sergio Giovanni Giuseppe Luca Matteo Lorenzo Lars Erik Sven Piotr Tomasz Mohammed Muhammad
    Ahmed Ali Omar Hassan Ibrahim Raj Rahul Hiroshi Kenji Mehmet""",
    """Анна Вера Елена Ирина Мария Наталья Ольга Татьяна Анастасия Екатерина Светлана Юлия Людмила Галина Дарья
    Ксения Марина Нина Полина Софья Алина Валентина Виктория Евгения Оксана Лариса""",
    """Алексей Андрей Борис Виктор Иван Михаил Николай Павел Александр Дмитрий Сергей Владимир Максим Евгений Олег
    Игорь Юрий Роман Артём Константин Антон Денис Кирилл Григорий Пётр Фёдор Василий Анатолий""",
    """Μαρία Ελένη Κατερίνα Βασιλική Σοφία Αγγελική Γεωργία Δήμητρα Άννα Ειρήνη Ιωάννα Χριστίνα""",
    """Γιώργος Γιάννης Δημήτρης Κώστας Νίκος Παναγιώτης Βασίλης Χρήστος Αθανάσιος Μιχάλης Γεώργιος Ιωάννης Νικόλαος
    Ανδρέας""",
)]
# Forms of address; the names after them are personal.
TITLES = ("Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Señor Señora Господин Госпожа "
          "Mister Doctor Professor Sir Sr Sra Signor Signora Mme Mlle Κύριος Κυρία κύριος κυρία господин госпожа").split()
# Phrases that introduce a name.
INTRODUCTIONS = ("my name is|My name is|mein Name ist|Mein Name ist|ich heiße|Ich heiße|je m'appelle|Je m'appelle|me llamo|"
                 "Me llamo|mi chiamo|Mi chiamo|меня зовут|Меня зовут|με λένε|Με λένε")

# Letters and digits are only exchanged within one of these groups.
ALPHABETS = ["0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ",
             "àáâäèéêëíîïóôöùúûü", "ÀÁÂÄÈÉÊËÍÎÏÓÔÖÙÚÛÜ", "аеиоуыэюя", "бвгджзйклмнпрстфхцчшщ",
             "АЕИОУЫЭЮЯ", "БВГДЖЗЙКЛМНПРСТФХЦЧШЩ", "ёіїє", "ЁІЇЄ", "ґђјљњћџў", "ҐЂЈЉЊЋЏЎ",
             "ãåæõøœąęěőűůāēīōūăýìò", "ÃÅÆÕØŒĄĘĚŐŰŮĀĒĪŌŪĂÝÌÒ", "çćčďđğłńňñřśšşťțźżž", "ÇĆČĎĐĞŁŃŇÑŘŚŠŞŤȚŹŻŽ",
             "αεηιουω", "ΑΕΗΙΟΥΩ", "άέήίόύώ", "ΆΈΉΊΌΎΏ", "βγδζθκλμνξπρστφχψ", "ΒΓΔΖΘΚΛΜΝΞΠΡΣΤΦΧΨ",
             # Armenian, Georgian, Hebrew, Arabic, Devanagari, kana, Han and Hangul letters.
             *("".join(map(chr, range(first, last + 1))) for first, last in (
                 (0x531, 0x556), (0x561, 0x586), (0x10D0, 0x10F0), (0x5D0, 0x5EA), (0x620, 0x63A), (0x641, 0x64A),
                 (0x915, 0x939), (0x3041, 0x3096), (0x30A1, 0x30FA), (0x4E00, 0x9FFF), (0xAC00, 0xD7A3)))]

# Also O'Brien, McDonald and Anne-Marie, but without the s of a genitive.
_NAME = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}+(?:(?:['’-](?!s\b)\p{Lu}?|\p{Lu})\p{Ll}+)*+"
PATTERNS = {
    # An address starts where no character of one precedes, so a long run of letters is read once. Of two
    # addresses without anything between them, only the first is found.
    "email": regex.compile(r"(?<![\w.%+-])[\w.%+-]++@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}"),
    "card": regex.compile(r"(?<![\w+])\d(?:[ -]?\d){12,18}(?!\w)"),
    "phone": regex.compile(r"(?<!\w)(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}"
                           r"|\(\d{3}\) ?\d{3}-\d{4}|\d{3}[.-]\d{3}[.-]\d{4}"
                           # National forms with a trunk 0 (9 to 12 digits, no dates) or 8.
                           r"|(?<![\d.,:/-])(?!\d\d[./-]\d\d[./-]\d{4})(?=(?:[ ()./-]{0,2}\d){9,12}(?![ ./-]?\d))"
                           r"\(?0[1-9]\d{0,3}\)?(?:[ ./-]{0,2}\d{2,8}){1,4}"
                           r"|8[ -]?\(\d{3}\) ?\d{3}[ -]\d{2}[ -]\d{2})(?!\w)"),
    "national_id": regex.compile(r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"),
    "ip": regex.compile(r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\w)"),
    "name": regex.compile(rf"(?<!\w)(?:(?:(?:{'|'.join(TITLES)})\.?|{INTRODUCTIONS}) ({_NAME})(?: (?:\p{{Lu}}\. )?({_NAME}))?"
                          rf"|(\L<first>) (?:\p{{Lu}}\. )?({_NAME}))(?!\w)", first=[n for names in FIRST_NAMES for n in names]),
}
KINDS = list(PATTERNS)

_GROUP = {c: (alphabet, k) for alphabet in ALPHABETS for k, c in enumerate(alphabet)}
_GENDER = {name: names for names in FIRST_NAMES for name in names}


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit of a card number."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


class Cipher:
    """Keyed one-to-one replacement of texts within their format."""

    def __init__(self, key: bytes):
        self.key = hashlib.sha256(key).digest()

    def _stream(self, tweak: str, size: int) -> bytes:
        return hashlib.shake_256(self.key + tweak.encode("utf-8", "surrogatepass")).digest(2 * size)

    def text(self, kind: str, value: str, fixed: int = 0) -> str:
        """Replace ``value`` by another text of its format, one-to-one.

        The value is enciphered, moved on by one place and deciphered, which
        leaves no value as it is.
        """
        out = list(self._shifted(kind, value, fixed, 1))
        for k in range(len(out) - 1, fixed - 1, -1):
            if out[k] in _GROUP:
                alphabet, place = _GROUP[out[k]]
                out[k] = alphabet[(place + 1) % len(alphabet)]
                if place + 1 < len(alphabet):
                    break
        return self._shifted(kind, "".join(out), fixed, -1)

    def _shifted(self, kind: str, value: str, fixed: int, sign: int) -> str:
        """Encipher (``sign`` 1) or decipher (-1) the letters and digits after the first ``fixed`` characters.

        The characters are dealt to two halves that shift each other in turn
        by keyed amounts, which can be undone and so never maps two values of
        one format to the same result.
        """
        out, at = list(value), [k for k, c in enumerate(value) if k >= fixed and c in _GROUP]
        halves = at[::2], at[1::2]
        for turn in range(6)[::sign]:
            moved, other = halves[turn % 2], halves[1 - turn % 2]
            tweak = f"{kind}\0{turn}\0{len(value)}\0" + "".join(out[k] for k in other)
            stream = self._stream(tweak, len(moved))
            for n, k in enumerate(moved):
                alphabet, place = _GROUP[out[k]]
                shift = int.from_bytes(stream[2 * n:2 * n + 2], "big")
                out[k] = alphabet[(place + sign * shift) % len(alphabet)]
        return "".join(out)

    def first_name(self, name: str) -> str:
        """Another name of the same script and gender; unknown names are enciphered."""
        names = _GENDER.get(name)
        if names is None:
            # Listed names are surrogates of each other only.
            new = self.text("name", name)
            while new in _GENDER:
                new = self.text("name", new)
            return new
        return names[(names.index(name) + 1 + self._stream("first" + names[0], 1)[0] % (len(names) - 1)) % len(names)]


def _card(cipher: Cipher, value: str) -> str:
    """Keep the issuer's first digit and the grouping, and set the check digit right."""
    at = max(k for k, c in enumerate(value) if c.isdigit())
    new = cipher.text("card", value[:at], fixed=1)
    digits = "".join(c for c in new if c.isdigit())
    check = next(d for d in "0123456789" if passes_luhn(digits + d))
    return new + check + value[at + 1:]


def _ip(cipher: Cipher, value: str) -> str:
    """Encipher the 32-bit number, move it on by one and decipher it, so that another address results."""
    number = int.from_bytes(bytes(map(int, value.split("."))), "big")
    left, right = number >> 16, number & 0xFFFF
    for turn in range(4):
        left, right = right, left ^ int.from_bytes(cipher._stream(f"ip{turn}:{right}", 1), "big")
    number = ((left << 16 | right) + 1) % (1 << 32)
    left, right = number >> 16, number & 0xFFFF
    for turn in range(4)[::-1]:
        left, right = right ^ int.from_bytes(cipher._stream(f"ip{turn}:{left}", 1), "big"), left
    return ".".join(map(str, (left << 16 | right).to_bytes(4, "big")))


def _phone(cipher: Cipher, value: str) -> str:
    """Keep the country code or the trunk 0; other numbers get no 0 in its place."""
    kept = regex.match(r"\+\d{1,3}(?=[ .(-])|\(?0", value)
    new = cipher.text("phone", value, fixed=kept.end() if kept else 0)
    while not kept and regex.match(r"\(?0", new):
        new = cipher.text("phone", new)
    return new


def _email(cipher: Cipher, value: str) -> str:
    return cipher.text("email", value[:value.rindex(".")]) + value[value.rindex("."):]


REPLACE: dict[str, Callable[[Cipher, str], str]] = {
    "email": _email, "card": _card, "phone": _phone, "ip": _ip,
    "national_id": lambda cipher, value: cipher.text("national_id", value),
}


def find_entities(text: str) -> dict[str, str]:
    """Personal values in a text with their kinds; parts of names are values of their own."""
    found: dict[str, str] = {}
    for kind, pattern in PATTERNS.items():
        if kind == "email" and "@" not in text:
            continue
        for m in pattern.finditer(text):
            if kind == "name":
                for part in filter(None, m.groups()):
                    found.setdefault(part, "name")
            elif kind != "card" or passes_luhn("".join(c for c in m.group() if c.isdigit())):
                found.setdefault(m.group(), kind)
    return found


def replace_entities(text: str, cipher: Cipher) -> tuple[str, dict[str, str], dict[str, str]]:
    """(new text, kinds by value, surrogates by value).

    Each later mention of a name's part is replaced like the first one, so
    references within the text stay whole.  A surrogate depends on the key and
    the value alone; all values are replaced in one pass, so one may equal
    another value of the text.
    """
    kinds = find_entities(text)
    if not kinds:
        return text, kinds, {}
    given = {value: cipher.first_name(value) if kind == "name" else REPLACE[kind](cipher, value)
             for value, kind in kinds.items()}
    longest_first = sorted(given, key=len, reverse=True)
    mentions = [rf"(?<!\w){regex.escape(v)}(?!\w)" if kinds[v] == "name" else regex.escape(v) for v in longest_first]
    return regex.sub("|".join(mentions), lambda m: given[m.group()], text), kinds, given


def with_surrogates(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace personal data in ``text`` and append how many values of each kind it held.

    Adds ``entities`` (map of kind to the number of different values) and
    replaces any column of that name; others pass through.  Null texts stay null, texts without
    personal data stay as they are.  The same key gives the same surrogates
    in every run; whoever has the key could undo them, so keep or destroy it.
    """
    kept = [c for c in docs.columns if c != "entities"]
    at = kept.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cipher = Cipher(key)
        for batch in batches:
            texts, counts = [], []
            for value in batch.column(at):
                text, kinds = value.as_py(), {}
                if text:
                    text, kinds, _ = replace_entities(text, cipher)
                texts.append(text)
                held = list(kinds.values())
                counts.append([(k, held.count(k)) for k in KINDS if k in held])
            columns = list(batch.columns)
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(counts, pa.map_(pa.string(), pa.int32()))], names=[*kept, "entities"])

    fields = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept]
    return docs.select(*[F.col(f"`{c}`") for c in kept]).mapInArrow(run, ", ".join([*fields, "entities map<string,int>"]))
