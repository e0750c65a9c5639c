-- Per account: connect and final dates as MM/dd/yyyy text.
SELECT ub_master_id, strftime(connect_date, '%m/%d/%Y') AS connect_date_text, strftime(final_date, '%m/%d/%Y') AS final_date_text
FROM ub_master
