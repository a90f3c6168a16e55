"""Column expressions shared by batch and streaming operators."""

from candlewise.functions.columns import (
    bucket_from_epoch_ms,
    bucket_from_epoch_s,
    candle_direction,
    comment_text,
    decode_value,
    encode_json,
    floor_time,
    from_epoch_ms,
    from_epoch_s,
    keyword_pattern,
    lookback_bounds,
    mentions,
    parse_json,
    plain_number_text,
    shift_append,
    to_number,
)
from candlewise.functions.polarity import (
    InlineLexicon,
    LexiconTooLarge,
    lexicon_lookup,
    polarity,
)
