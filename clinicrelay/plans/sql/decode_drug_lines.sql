SELECT source_topic, msg_partition, msg_offset, line_number, is_null_line, msl_drug_id,
    quantity_dispensed, dose_strength, unit_quantity_per_dose, frequency, unit_of_measurement,
    medication_id
FROM dispensed_lines
