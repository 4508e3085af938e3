"""Personal names in judgment text.

A name is two or three Chinese characters, or three or four after a surname of
two characters, or any number in parts joined by middle dots, as in names taken
over from other languages.  It counts as a name only when it ends where the text
ends, at a character that is no Chinese one, or where other wording of a judgment begins.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COMPOUND_SURNAMES = ("欧阳", "司马", "上官", "诸葛", "皇甫", "尉迟", "夏侯", "公孙", "慕容", "令狐", "司徒", "司空",
                     "东方", "端木", "长孙", "宇文", "轩辕", "申屠", "南宫", "西门", "呼延", "赫连", "淳于", "闻人",
                     "钟离", "鲜于", "澹台", "濮阳", "太史", "公冶", "独孤", "第五")
HAN = "\\p{IsHan}"
# A year in Chinese or other digits, or a month.  Zeros are written with many look-alike signs.
DATE_START = f"二(?:〇|零|[^{HAN}\\p{{P}}])|一九[一二三四五六七八九〇零]|[一二三四五六七八九十]{{1,2}}月"
# What follows a name in a signature: the copy's certification, annexes, or the next title's first words.
NEXT_WORDS = "本件|此件|本页|与原|核对|无异|无误|附|文书|申请|逾期|人民|执行|见习|代理|助理|实习|速录|法官"
# White space of any width.
BLANKS = "[\\s\\u00a0\\u2000-\\u200b\\u3000]+"
MASK = "某"

DOT = "[·•・‧]"
_FULL = f"{HAN}{{1,12}}?(?:{DOT}{HAN}{{1,12}}?)+|(?:{'|'.join(COMPOUND_SURNAMES)}){HAN}{{1,2}}?|{HAN}{{2,3}}?"
_SIGNED = f"^[^{HAN}]*({_FULL})(?=\\z|[^{HAN}]|{DATE_START}|{NEXT_WORDS})"

# Role words before a name, and two- or three-character details of a person that are no name.
_ROLE = "^.*(?:代理人|辩护人|原告人?|被告人?|上诉人|申请人|第三人)"
_DETAIL = ("^(?:男|女|住|曾用|身份|电话|联系|上述|上列|该|系|均)|(?:族|省|市|县|区|群众|文化|职员|员工|工人|农民|无业|个体"
           "|干部|党员|律师|授权|代理|辩护|公司|法律|中心|援助|职务|单位|地址|出庭|参加|诉讼)\\z")


def signed_name(text: Column) -> Column:
    """The name at the start of what follows an officer's title; an empty string when there is none."""
    name = F.regexp_extract(F.regexp_replace(text, BLANKS, ""), _SIGNED, 1)
    return F.when(F.contains(name, F.lit(MASK)), F.lit("")).otherwise(name)


def listed_name(token: Column) -> Column:
    """The name that one entry of a counsel list consists of, or NULL when the entry is something else."""
    rest = F.regexp_replace(F.regexp_replace(token, BLANKS, ""), _ROLE, "")
    whole = rest.rlike(f"^(?:{_FULL})\\z") & ~rest.rlike(_DETAIL) & ~F.contains(rest, F.lit(MASK))
    return F.when(whole, rest)
