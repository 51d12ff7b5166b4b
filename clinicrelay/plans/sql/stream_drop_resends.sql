SELECT DISTINCT msg_value, topic, message_id FROM routed_rows
