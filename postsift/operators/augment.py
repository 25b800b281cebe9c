"""Class balancing and augmentation of training rows, keyed by (id, copy).

Copy 0 is the original row; copies 1, 2, ... are new rows. Every random choice
(item order, synonym choice, masked positions, batch order) is a hash of
(seed, id, copy, position, ...), so a result never depends on partitioning,
and a retried task makes the same choices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postsift.functions.hashing import draw_below, hash64, top_bits, unit_draw
from postsift.functions.text import split_items, strip_html
from postsift.operators.rank import id_bucket, two_level_rank
from postsift.operators.vocab import CLS_ID, MASK_ID, MAX_LEN, PAD_ID, SEP_ID, encode_sequences

SEED = 0
IGNORE_INDEX = -100


def oversample_to_max(labelled: DataFrame, label_col: str = "jobflag", keys: tuple[str, ...] = ()) -> DataFrame:
    """id, jobflag, copy, is_augmented: originals plus round-robin copies up to the largest class.

    In a class of c rows (ordered by id, r = 0..c-1) row r gets
    (M - c) div c + (1 if r < (M - c) mod c) copies, M the largest class size.
    With `keys`, which come first in the result, each of their values is balanced by itself.
    """
    group = [*keys, label_col]
    base = labelled.select(*keys, "id", label_col)
    sizes = base.groupBy(*group).agg(F.count(F.lit(1)).alias("_c"))
    sizes = sizes.withColumn("_M", F.max("_c").over(Window.partitionBy(*keys)))
    ranked = two_level_rank(id_bucket(base, group), group, [F.col("id")], F.col("_id_bucket"), "_r").drop("_id_bucket")
    gap = F.col("_M") - F.col("_c")
    n_copies = (F.floor(gap / F.col("_c")) + F.when((F.col("_r") - 1) < gap % F.col("_c"), 1).otherwise(0)).cast("int")
    with_n = ranked.join(F.broadcast(sizes), group).withColumn("_n", n_copies)
    originals = with_n.select(*keys, "id", label_col, F.lit(0).alias("copy"))
    copies = with_n.where(F.col("_n") > 0).select(
        *keys, "id", label_col, F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("copy"))
    return originals.unionByName(copies).withColumn("is_augmented", F.col("copy") > 0)


def shuffled_items(description: Column, seed: int = SEED) -> Column:
    """The '<li>' pieces of a description in an order hashed from (seed, id, copy, piece), joined with ''."""
    pieces = split_items(description)
    keyed = F.transform(pieces, lambda p, i: F.struct(hash64(F.lit(seed), F.col("id"), F.col("copy"), i).alias("h"),
                                                      i.alias("i"), p.alias("p")))
    ordered = F.transform(F.array_sort(keyed), lambda s: s["p"])
    return F.array_join(ordered, "")


def shuffle_items(copies: DataFrame, seed: int = SEED) -> DataFrame:
    """id, copy, text: the '<li>' pieces of `description` in a hashed order, joined with ''."""
    return copies.select("id", "copy", shuffled_items(F.col("description"), seed).alias("text"))


def substitute_synonyms(copies: DataFrame, thesaurus: DataFrame, seed: int = SEED, share: float = 0.3) -> DataFrame:
    """id, copy, text, n_replaced: tokens (single-space split) replaced by thesaurus synonyms.

    A token equal to a head word (case-sensitive) is replaced with probability
    `share` by one of its synonyms; both draws hash (seed, id, copy, position).
    """
    tokens = copies.select("id", "copy", F.posexplode(F.split(F.col("text"), " ", -1)).alias("pos", "token"))
    heads = thesaurus.select(F.col("word").alias("token"), "synonyms")
    joined = tokens.join(heads, "token", "left")
    n_syn = F.coalesce(F.size("synonyms"), F.lit(0))
    replace = (n_syn > 0) & (unit_draw(F.lit(seed), F.lit("swap"), F.col("id"), F.col("copy"), F.col("pos"))
                             < F.lit(share))
    pick = F.pmod(hash64(F.lit(seed), F.lit("pick"), F.col("id"), F.col("copy"), F.col("pos")),
                  F.greatest(n_syn, F.lit(1)).cast("long"))
    new = F.when(replace, F.element_at("synonyms", (pick + 1).cast("int"))).otherwise(F.col("token"))
    out = joined.select("id", "copy", "pos", new.alias("tok"), (new != F.col("token")).alias("changed"))
    grouped = out.groupBy("id", "copy").agg(
        F.array_sort(F.collect_list(F.struct("pos", "tok"))).alias("s"),
        F.sum(F.col("changed").cast("int")).cast("int").alias("n_replaced"))
    return grouped.select("id", "copy", F.array_join(F.transform("s", lambda x: x["tok"]), " ").alias("text"),
                          "n_replaced")


def content_len(mask: Column) -> Column:
    """Content length of an encoded row: sum of the attention mask minus the two markers."""
    return F.aggregate(mask, F.lit(0), lambda a, x: a + x) - 2


def _content(ids: Column, lc: Column) -> Column:
    """The content ids of an encoded row: positions 1..lc, between [CLS] and [SEP]."""
    return F.slice(ids, 2, F.greatest(lc, F.lit(0)))


def _frame(content: Column, lc: Column, first: Column, last: Column, pad: Column) -> Column:
    """first, content, last, then padding up to MAX_LEN (a row of lc content values)."""
    return F.concat(F.array(first), content, F.array(last), F.array_repeat(pad, F.lit(MAX_LEN - 2) - lc))


def mask_tokens(encoded: DataFrame, ratio: float = 0.1, seed: int = SEED, mask_id: int = MASK_ID) -> DataFrame:
    """Replace floor(ratio * L_c) distinct content positions (1..L_c) by the mask id.

    Positions are those with the smallest hash of (seed, id, copy, position);
    originals (copy 0) are returned unchanged. Only the content positions are
    keyed and sorted -- padding, [CLS] and [SEP] are put back around them --
    and the first k are masked with slice(), so no per-position step rescans
    the row and short texts cost little however long the padded row is.
    """
    lc = content_len(F.col("attention_mask"))
    k = F.floor(F.lit(float(ratio)) * lc.cast("double")).cast("int")
    keyed = F.transform(_content(F.col("input_ids"), lc), lambda t, j: F.struct(
        hash64(F.lit(seed), F.col("id"), F.col("copy"), j + 1).alias("h"), j.alias("j"), t.alias("t")))
    ordered = F.array_sort(keyed)
    chosen = F.transform(F.slice(ordered, 1, k), lambda s: F.struct(s["j"].alias("j"), F.lit(mask_id).alias("t")))
    rest = F.transform(F.slice(ordered, k + 1, MAX_LEN), lambda s: F.struct(s["j"].alias("j"), s["t"].alias("t")))
    content = F.transform(F.array_sort(F.concat(chosen, rest)), lambda s: s["t"])
    masked = _frame(content, lc, F.lit(CLS_ID), F.lit(SEP_ID), F.lit(PAD_ID))
    return encoded.withColumn("input_ids", F.when(F.col("copy") > 0, masked).otherwise(F.col("input_ids")))


def masked_words(words: Column, ratio: float = 0.1, seed: int = SEED) -> Column:
    """A row's words (id, copy) without those that mask_tokens() hides in its encoding; their order is not kept.

    For models that count words, where a mask says nothing.
    """
    n_masked = F.floor(F.lit(float(ratio)) * F.size(words)).cast("int")
    keyed = F.transform(words, lambda w, j: F.struct(hash64(F.lit(seed), F.col("id"), F.col("copy"), j + 1).alias("h"),
                                                    j.alias("j"), w.alias("w")))
    # Not array_sort(), which calls a comparison function for each pair of words.
    return F.slice(F.sort_array(keyed), n_masked + 1, F.size(words)).getField("w")


def epoch_batches(rows: DataFrame, epochs: int = 10, batch: int = 16, seed: int = SEED) -> DataFrame:
    """epoch, id, copy, batch: per epoch a hashed order of all rows cut into batches."""
    expanded = rows.select("id", "copy", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))).alias("epoch"))
    keyed = expanded.withColumn("_h", hash64(F.lit(seed), F.col("epoch"), F.col("id"), F.col("copy")))
    ranked = two_level_rank(keyed, ["epoch"], [F.col("_h"), F.col("id"), F.col("copy")], top_bits(F.col("_h")),
                            "_pos")
    return ranked.select(F.col("epoch").cast("int"), "id", "copy",
                         ((F.col("_pos") - 1) / batch).cast("int").alias("batch"))


def mlm_examples(encoded: DataFrame, vocab_words: int, epochs: int = 10, p: float = 0.15, seed: int = SEED,
                 first_word_id: int = 5, mask_id: int = MASK_ID) -> DataFrame:
    """epoch, id, input_ids, attention_mask, labels with fresh masking each epoch.

    A content position is selected with probability p; a selected position
    becomes the mask id (0.8), a random vocabulary word (0.1) or stays (0.1).
    labels hold the original id at selected positions and -100 elsewhere.
    Only content positions are drawn for; [CLS], [SEP] and padding are put
    back around them and are never selected.
    """
    lc = content_len(F.col("attention_mask"))
    # The same in all epochs, so found before the rows are repeated.
    rows = encoded.select("id", "attention_mask", lc.alias("_lc"), _content(F.col("input_ids"), lc).alias("_content"))
    rows = rows.select("*", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))).alias("epoch"))

    def below(share: float, tag: str, i: Column) -> Column:
        return draw_below(share, F.lit(seed), F.lit(tag), F.col("epoch"), F.col("id"), i)

    def position(t: Column, j: Column) -> Column:
        i = j + 1
        sel = below(p, "select", i)
        rnd = (F.lit(first_word_id) + F.pmod(hash64(F.lit(seed), F.lit("token"), F.col("epoch"), F.col("id"), i),
                                             F.lit(max(vocab_words, 1)).cast("long"))).cast("int")
        new = F.when(below(0.8, "action", i), F.lit(mask_id)).when(below(0.9, "action", i), rnd).otherwise(t)
        return F.when(sel, F.struct(new.alias("new"), t.alias("label"))) \
            .otherwise(F.struct(t.alias("new"), F.lit(IGNORE_INDEX).alias("label")))

    drawn = rows.select("epoch", "id", "attention_mask", "_lc", F.transform("_content", position).alias("_r"))
    ignore = F.lit(IGNORE_INDEX)
    return drawn.select(
        F.col("epoch").cast("int"), "id",
        _frame(F.col("_r.new"), F.col("_lc"), F.lit(CLS_ID), F.lit(SEP_ID), F.lit(PAD_ID))
        .alias("input_ids"),
        "attention_mask",
        _frame(F.col("_r.label"), F.col("_lc"), ignore, ignore, ignore).alias("labels"))


# Augmentation methods by letter: l = shuffle list items, s = synonyms from a
# thesaurus, m = mask encoded tokens. Applied in the order l, strip markup, s,
# encode, m; originals (copy 0) are never changed.
AUGMENT_METHODS = ("l", "s", "m")


def augment(rows: DataFrame, methods: str, vocab: DataFrame, thesaurus: DataFrame | None = None,
            ratio: float = 0.1, seed: int = SEED) -> DataFrame:
    """id, copy, input_ids, attention_mask, label for rows (id, copy, description, label).

    `description` is the cleaned text with its list markup; copy 0 rows are
    originals and copy > 0 rows are augmented with the methods named by the
    letters of `methods` (see AUGMENT_METHODS). An empty string gives plain
    repeats. Unknown letters are an error.
    """
    unknown = sorted(set(methods) - set(AUGMENT_METHODS))
    if unknown:
        raise ValueError(f"unknown augmentation method(s) {unknown}; known: {list(AUGMENT_METHODS)}")
    if "s" in methods and thesaurus is None:
        raise ValueError("method 's' needs a thesaurus table (word, synonyms)")
    is_copy = F.col("copy") > 0
    text = F.col("description")
    if "l" in methods:
        text = F.when(is_copy, shuffled_items(text, seed)).otherwise(text)
    docs = rows.select("id", "copy", "label", strip_html(text).alias("text"))
    if "s" in methods:
        swapped = substitute_synonyms(docs.where(is_copy).select("id", "copy", "text"), thesaurus, seed)
        copies = docs.where(is_copy).select("id", "copy", "label").join(swapped.select("id", "copy", "text"),
                                                                         ["id", "copy"])
        docs = docs.where(~is_copy).unionByName(copies)
    encoded = encode_sequences(docs, vocab, keys=("id", "copy"))
    if "m" in methods:
        encoded = mask_tokens(encoded, ratio, seed)
    return encoded.select("id", "copy", "input_ids", "attention_mask", "label")
