"""Tests for preference pair formatting. All chat turns are synthetic."""

from panelcast.llm.preferences import (
    ChatTemplate,
    format_preferences,
    format_sided_turns,
)
from panelcast.sources.tables import create_local_frame
from tests.llm.made_up_corpus import collect_sorted_rows, with_conflicting_columns

SIMPLE_TEMPLATE = ChatTemplate(
    opening="<", separator=">", closing="|", trained_roles=("a",), default_role="?"
)


def make_turns(spark, rows):
    return with_conflicting_columns(
        create_local_frame(
            spark, rows, "conv_id long, turn long, role string, text string"
        )
    )


def make_conversation(conv_id, *texts):
    return [
        (conv_id, turn_index, "ua"[turn_index % 2], text)
        for turn_index, text in enumerate(texts)
    ]


def collect_pairs(spark, chosen, rejected, **options):
    rows = collect_sorted_rows(
        format_preferences(
            make_turns(spark, chosen[::-1]),
            make_turns(spark, rejected),
            SIMPLE_TEMPLATE,
            **options,
        )
    )
    return sorted(rows, key=lambda row: (row["conv_id"] or 0, row["page"]))


def get_masked_spans(row, side):
    return [row[side][span["start"] : span["end"]] for span in row[f"{side}_mask"]]


def test_prompt_is_common_prefix_and_loss_mask_covers_only_replies(spark):
    chosen = make_conversation(1, "hi", "yes", "why", "so 🙂", "and", "<a>|")
    rejected = make_conversation(1, "hi", "yes", "why", "no", "and")
    (row,) = collect_pairs(spark, chosen, rejected)
    assert (row["prompt_turns"], row["prompt"], row["trainable"]) == (
        3,
        "<u>hi|<a>yes|<u>why|",
        True,
    )
    assert (row["chosen"], row["rejected"]) == (
        "<a>so 🙂|<u>and|<a><a>||",
        "<a>no|<u>and|",
    )
    assert (get_masked_spans(row, "chosen"), get_masked_spans(row, "rejected")) == (
        ["so 🙂|", "<a>||"],
        ["no|"],
    )


def test_handles_edge_case_pairs(spark):
    long_text = "x" * 2_000_000
    tied_turns = [(4, 0, "u", "b"), (4, 0, "u", "a"), (4, None, None, None)]
    chosen = [
        *make_conversation(None, "q", long_text),
        *make_conversation(1, "same"),
        *make_conversation(2, "alone"),
        *make_conversation(3, "q", ""),
        *tied_turns,
        *tied_turns,
    ]
    rejected = [
        *make_conversation(None, "q", "r"),
        *make_conversation(1, "same"),
        *make_conversation(3, "q"),
        *tied_turns,
        *make_conversation(5, "other"),
    ]
    rows = collect_pairs(spark, chosen, rejected)
    assert [
        (row["prompt"], row["chosen"], row["rejected"], row["trainable"])
        for row in rows
    ] == [
        ("<u>q|", f"<a>{long_text}|", "<a>r|", True),
        ("<u>same|", "", "", False),
        ("", "<u>alone|", "", False),
        ("<u>q|", "<a>|", "", False),
        ("<?>|<u>a|<u>b|", "", "", False),
        ("", "", "<u>other|", False),
    ]
    assert collect_pairs(spark, [], []) == []


def test_single_table_input_matches_two_table_input(spark):
    turns_by_side = {
        "chosen": make_conversation(1, *"abcd"),
        "rejected": make_conversation(1, *"abcX"),
        "draft": make_conversation(1, "z"),
        None: make_conversation(2, "z"),
    }
    rows = [(*turn, side) for side, turns in turns_by_side.items() for turn in turns]
    turns_df = create_local_frame(
        spark, rows, "conv_id long, turn long, role string, text string, side string"
    )
    formatted = collect_sorted_rows(
        format_sided_turns(with_conflicting_columns(turns_df), SIMPLE_TEMPLATE)
    )
    assert (
        formatted
        == collect_pairs(spark, turns_by_side["chosen"], turns_by_side["rejected"])
        and formatted[0]["prompt_turns"] == 3
    )


def test_concatenated_pages_match_unpaginated_output(spark):
    chosen = make_conversation(1, *"abcdefghijklmn")
    rejected = make_conversation(1, *"abcdeXghijklm")
    (unpaginated,), pages = collect_pairs(spark, chosen, rejected), collect_pairs(
        spark, chosen, rejected, page_turns=4
    )
    assert [page["prompt_turns"] for page in pages] == [4, 1, 0, 0]
    assert all(
        "".join(page[column] for page in pages) == unpaginated[column]
        for column in ("prompt", "chosen", "rejected")
    )
    assert [
        reply for page in pages for reply in get_masked_spans(page, "rejected")
    ] == get_masked_spans(unpaginated, "rejected")


def test_defaults_to_chatml_and_uses_no_python_udfs(spark, capsys):
    conversation_df = make_turns(spark, [(1, 0, "user", "hi")])
    formatted_df = format_preferences(conversation_df, conversation_df)
    formatted_df.explain()
    assert formatted_df.first()["prompt"] == "<|im_start|>user\nhi<|im_end|>\n"
    plan = capsys.readouterr().out
    assert "Aggregate" in plan and not any(
        node in plan for node in ("Python", "Arrow", "Pandas")
    )
