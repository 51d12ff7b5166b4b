SELECT source_topic, msg_partition, msg_offset, topic,
    row_number() OVER (
        PARTITION BY source_topic, msg_partition, topic ORDER BY msg_offset
    ) AS send_order,
    delivered_key AS msg_key, delivered_value AS msg_value,
    array_to_string(list_append(
        [concat_ws('=', header.key, hex(header.value)) FOR header IN headers IF header.key NOTNULL],
        'source-timestamp=' || hex(floor(epoch_us(received_at) / 1000)::BIGINT::VARCHAR)
    ), ',') AS header_list
FROM service_deliveries
