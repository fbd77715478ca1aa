"""Generation of surrogate personal names by gender and script."""

import re
from random import Random

# Less common given names by script and gender. Surrogates are sampled from this pool first.
GIVEN_NAME_POOL = {
    "latin female": """
        Adela Agatha Beatrix Bianca Cecily Celeste Clarissa Cordelia Daphne Delia Edith Eleanor Estelle Felicity Flora
        Greta Harriet Imogen Ingrid Judith Leonora Lydia Mabel Matilda Miriam Nadine Odette Paulina Philippa Ramona
        Rosalind Selma Sylvia Tabitha Thea Valerie Vera Winifred Yvonne Zora""",
    "latin male": """
        Alban Alfred Ambrose Barnaby Basil Bruno Cedric Conrad Cornelius Desmond Edgar Edmund Emil Fabian Felix Gilbert
        Gustav Hector Horace Hugo Jasper Leopold Lionel Magnus Maurice Nigel Oscar Otto Percy Quentin Roland Rufus
        Rupert Silas Theodore Tobias Ulrich Vincent Wilfred Xavier""",
    "latin unknown": """
        Alex Ariel Avery Blair Casey Dominique Drew Emery Finley Jamie Jordan Kendall Marley Morgan Noel Quinn Reese
        Riley Robin Rowan Sam Sascha Sidney Skyler""",
    "cyrillic female": "Алевтина Варвара Вера Галина Зинаида Зоя Инна Клавдия Лариса Лидия Нина Раиса Тамара Ульяна",
    "cyrillic male": "Аркадий Борис Вадим Глеб Григорий Ефим Захар Леонид Матвей Олег Семён Тимофей Фёдор Яков",
    "cyrillic unknown": "Валя Женя Саша Слава Шура",
    "han female": "丽 娜 娟 婷 敏 燕 玲 秀 艳 芳 英 静",
    "han male": "伟 军 刚 勇 强 斌 明 杰 涛 磊 超 鹏",
    "han unknown": "华 宁 安 平 文 晓 晨 欣 瑞 雨 青 嘉",
}
# Once the pool is exhausted, given names are generated from syllables and a gender-specific suffix.
SYLLABLES = {
    "latin": "ba be ca ce da de do fa fe ga ha jo ka la le li lo ma me mi na ni ra re ro sa se ta te to va ve vi",
    "cyrillic": "бо ва ве ви да до за ла ле лю ма ми ни ра ро са се та фе",
}
GIVEN_NAME_ENDINGS = {
    "latin female": "bella lia lina linda na nette ra rina ssa",
    "latin male": "bert dor fred lius mund nard ndro ric vin",
    "latin unknown": "den len ley ren ry",
    "cyrillic female": "лина мила мира на слава",
    "cyrillic male": "дим мир слав фей фим",
    "cyrillic unknown": "ня ша",
}
# Surnames are generated from one or more stems and a suffix.
SURNAME_PARTS = {
    "latin": (
        "al ash bel bran cal dor el fair gar hal kel lan mar nor pen ren sal thorn val wes",
        "berg by don er ez field ford ley man mont son stein ton wick wood",
    ),
    "cyrillic": (
        "бел вол гор дуб зим кар лес мир нов пол рад сол тих фед",
        "аков анов еев енков ин инов ов ухин",
    ),
    "han": (
        "王 李 张 刘 陈 杨 黄 赵 吴 周 徐 孙 马 朱 胡 郭 何 林 罗 高 叶 苏 魏 吕 丁 沈 姚 卢 姜 崔",
        "",
    ),
}


def plain_name(written: str) -> str:
    """Normalise a name by case-folding it."""
    return written.casefold()


def plain_surname(written: str) -> str:
    """Case-fold a surname or patronymic and strip any Russian gender suffix, so family members share one form."""
    return re.sub("(?:(?<=ов|ев|ин)а|(?<=ов|ев)(?:ич|на))$", "", written.casefold())


def make_given_name(style: str, random: Random, extra: int) -> str:
    """Sample a real given name for this script and gender, or generate one with ``extra`` additional syllables."""
    if not extra or style not in GIVEN_NAME_ENDINGS:
        return plain_name(
            "".join(random.choices(GIVEN_NAME_POOL[style].split(), k=1 + extra))
        )
    syllables = SYLLABLES[style.split()[0]].split()
    suffixes = GIVEN_NAME_ENDINGS[style].split()
    return "".join([*random.choices(syllables, k=extra), *random.choices(suffixes)])


def make_surname(script: str, random: Random, extra: int) -> str:
    """Generate a surname in the given script with ``extra`` additional stems."""
    stems, suffixes = (parts.split() for parts in SURNAME_PARTS[script])
    return "".join(
        [*random.choices(stems, k=1 + extra), *random.choices(suffixes or [""])]
    )


def write_name(value: str, like: str) -> str:
    """Format a name in uppercase if ``like`` is uppercase, otherwise in title case."""
    return value.upper() if like.isupper() else value.title()


def write_surname(value: str, like: str) -> str:
    """Format a surname to match the casing and gender suffix of ``like``."""
    return write_name(value + like.casefold().removeprefix(plain_surname(like)), like)
