SELECT source_topic, msg_partition, msg_offset, is_letter,
    string_split(error_text, ':')[1] AS error_kind, error_text, original
FROM opened_letters
