SELECT location, ts_utc, tenths / 10.0::DOUBLE AS temp_c FROM decoded_readings
