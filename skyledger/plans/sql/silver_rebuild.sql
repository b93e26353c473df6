WITH chosen AS ${bronze_rows}
SELECT * FROM ${chosen_as_silver}
