SELECT source_topic, msg_partition, msg_offset, status, header_timestamp, sending_application,
    receiving_application, message_id, hmis_code, mfl_code, message_type
FROM routing_decisions
