WITH chosen AS ${stage_rows}
SELECT * FROM ${chosen_as_silver}
