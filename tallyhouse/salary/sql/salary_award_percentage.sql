SELECT record_id, salary, benefits, award_percentage FROM ({{salary/typed_rows}})
