"""Reference Porter2 stemmer that follows the published algorithm step by step and shares no code with the library."""

# Vowels, exception lists and suffix tables from the Porter2 specification.
VOWELS = set("aeiouy")
EXCEPTIONS = {
    "skis": "ski",
    "skies": "sky",
    "dying": "die",
    "lying": "lie",
    "tying": "tie",
    "idly": "idl",
    "gently": "gentl",
    "ugly": "ugli",
    "early": "earli",
    "only": "onli",
    "singly": "singl",
    "sky": "sky",
    "news": "news",
    "howe": "howe",
    "atlas": "atlas",
    "cosmos": "cosmos",
    "bias": "bias",
    "andes": "andes",
}
FINAL_AFTER_STEP_1A = (
    "inning outing canning herring earring proceed exceed succeed".split()
)
STEP_2 = {
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "abli": "able",
    "entli": "ent",
    "izer": "ize",
    "ization": "ize",
    "ational": "ate",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "aliti": "al",
    "alli": "al",
    "fulness": "ful",
    "ousli": "ous",
    "ousness": "ous",
    "iveness": "ive",
    "iviti": "ive",
    "biliti": "ble",
    "bli": "ble",
    "ogi": "og",
    "fulli": "ful",
    "lessli": "less",
    "li": "",
}
STEP_3 = {
    "tional": "tion",
    "ational": "ate",
    "alize": "al",
    "icate": "ic",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
    "ative": "",
}
STEP_4 = "al ance ence er ic able ible ant ement ment ent ism ate iti ous ive ize ion".split()


class StemmerWord:
    """A word being stemmed, with the start offsets of regions R1 and R2. A consonant ``y`` is stored as ``Y``."""

    def __init__(self, token: str):
        self.text = ""
        for letter in token.removeprefix("'"):
            self.text += (
                "Y"
                if letter == "y" and (not self.text or self.text[-1] in VOWELS)
                else letter
            )
        prefixes = [
            prefix
            for prefix in ("gener", "commun", "arsen")
            if self.text.startswith(prefix)
        ]
        self.r1 = len(prefixes[0]) if prefixes else self.region_after(0)
        self.r2 = self.region_after(self.r1)

    def region_after(self, start: int) -> int:
        for i in range(start + 1, len(self.text)):
            if self.text[i - 1] in VOWELS and self.text[i] not in VOWELS:
                return i + 1
        return len(self.text)

    def cut(self, suffixes) -> tuple[str, str | None]:
        for i in range(len(self.text)):
            if self.text[i:] in suffixes:
                return self.text[:i], self.text[i:]
        return self.text, None

    def step_1a(self) -> None:
        self.text, _ = self.cut(["'", "'s", "'s'"])
        base, suffix = self.cut(["sses", "ied", "ies", "us", "ss", "s"])
        if suffix == "sses":
            self.text = base + "ss"
        elif suffix in ("ied", "ies"):
            self.text = base + "i" if len(base) >= 2 else base + "ie"
        elif suffix == "s" and VOWELS & set(base[:-1]):
            self.text = base

    def step_1b(self) -> None:
        base, suffix = self.cut(["eed", "eedly", "ed", "edly", "ing", "ingly"])
        if suffix in ("eed", "eedly"):
            self.text = base + "ee" if len(base) >= self.r1 else self.text
        elif suffix and VOWELS & set(base):
            self.text = base
            if base[-2:] in ("at", "bl", "iz"):
                self.text += "e"
            elif base[-2:] in [2 * letter for letter in "bdfgmnprt"]:
                self.text = base[:-1]
            elif self.r1 >= len(base) and ends_in_short_syllable(base):
                self.text += "e"

    def step_1c(self) -> None:
        base, suffix = self.cut(["y", "Y"])
        if suffix and len(base) >= 2 and base[-1] not in VOWELS:
            self.text = base + "i"

    def step_2(self) -> None:
        base, suffix = self.cut(STEP_2)
        if not suffix or len(base) < self.r1:
            return
        if (
            suffix == "ogi"
            and base[-1] != "l"
            or suffix == "li"
            and base[-1] not in "cdeghkmnrt"
        ):
            return
        self.text = base + STEP_2[suffix]

    def step_3(self) -> None:
        base, suffix = self.cut(STEP_3)
        if suffix and len(base) >= (self.r2 if suffix == "ative" else self.r1):
            self.text = base + STEP_3[suffix]

    def step_4(self) -> None:
        base, suffix = self.cut(STEP_4)
        if suffix and len(base) >= self.r2 and (suffix != "ion" or base[-1] in "st"):
            self.text = base

    def step_5(self) -> None:
        base, suffix = self.cut(["e", "l"])
        if suffix == "e" and (
            len(base) >= self.r2
            or len(base) >= self.r1
            and not ends_in_short_syllable(base)
        ):
            self.text = base
        elif suffix == "l" and len(base) >= self.r2 and base[-1] == "l":
            self.text = base


def ends_in_short_syllable(text: str) -> bool:
    pattern = "".join("v" if letter in VOWELS else "c" for letter in text)
    return pattern == "vc" or pattern.endswith("cvc") and text[-1] not in "wxY"


def stem(token: str) -> str:
    if token in EXCEPTIONS:
        return EXCEPTIONS[token]
    if len(token) <= 2:
        return token
    word = StemmerWord(token)
    word.step_1a()
    if word.text not in FINAL_AFTER_STEP_1A:
        for step in (
            word.step_1b,
            word.step_1c,
            word.step_2,
            word.step_3,
            word.step_4,
            word.step_5,
        ):
            step()
    return word.text.replace("Y", "y")
