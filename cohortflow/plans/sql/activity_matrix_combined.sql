-- The six monthly activity matrices side by side, one column per measure and period.
SELECT nid, accessfilepath,
       max(CASE WHEN period = 1 THEN initiated END) AS initiated_1,
       max(CASE WHEN period = 2 THEN initiated END) AS initiated_2,
       max(CASE WHEN period = 3 THEN initiated END) AS initiated_3,
       max(CASE WHEN period = 4 THEN initiated END) AS initiated_4,
       max(CASE WHEN period = 5 THEN initiated END) AS initiated_5,
       max(CASE WHEN period = 6 THEN initiated END) AS initiated_6,
       max(CASE WHEN period = 7 THEN initiated END) AS initiated_7,
       max(CASE WHEN period = 8 THEN initiated END) AS initiated_8,
       max(CASE WHEN period = 9 THEN initiated END) AS initiated_9,
       max(CASE WHEN period = 10 THEN initiated END) AS initiated_10,
       max(CASE WHEN period = 11 THEN initiated END) AS initiated_11,
       max(CASE WHEN period = 12 THEN initiated END) AS initiated_12,
       max(CASE WHEN period = 13 THEN initiated END) AS initiated_13,
       max(CASE WHEN period = 1 THEN exited END) AS exited_1,
       max(CASE WHEN period = 2 THEN exited END) AS exited_2,
       max(CASE WHEN period = 3 THEN exited END) AS exited_3,
       max(CASE WHEN period = 4 THEN exited END) AS exited_4,
       max(CASE WHEN period = 5 THEN exited END) AS exited_5,
       max(CASE WHEN period = 6 THEN exited END) AS exited_6,
       max(CASE WHEN period = 7 THEN exited END) AS exited_7,
       max(CASE WHEN period = 8 THEN exited END) AS exited_8,
       max(CASE WHEN period = 9 THEN exited END) AS exited_9,
       max(CASE WHEN period = 10 THEN exited END) AS exited_10,
       max(CASE WHEN period = 11 THEN exited END) AS exited_11,
       max(CASE WHEN period = 12 THEN exited END) AS exited_12,
       max(CASE WHEN period = 13 THEN exited END) AS exited_13,
       max(CASE WHEN period = 1 THEN exit_code END) AS exit_code_1,
       max(CASE WHEN period = 2 THEN exit_code END) AS exit_code_2,
       max(CASE WHEN period = 3 THEN exit_code END) AS exit_code_3,
       max(CASE WHEN period = 4 THEN exit_code END) AS exit_code_4,
       max(CASE WHEN period = 5 THEN exit_code END) AS exit_code_5,
       max(CASE WHEN period = 6 THEN exit_code END) AS exit_code_6,
       max(CASE WHEN period = 7 THEN exit_code END) AS exit_code_7,
       max(CASE WHEN period = 8 THEN exit_code END) AS exit_code_8,
       max(CASE WHEN period = 9 THEN exit_code END) AS exit_code_9,
       max(CASE WHEN period = 10 THEN exit_code END) AS exit_code_10,
       max(CASE WHEN period = 11 THEN exit_code END) AS exit_code_11,
       max(CASE WHEN period = 12 THEN exit_code END) AS exit_code_12,
       max(CASE WHEN period = 13 THEN exit_code END) AS exit_code_13,
       max(CASE WHEN period = 1 THEN pickup END) AS pickup_1,
       max(CASE WHEN period = 2 THEN pickup END) AS pickup_2,
       max(CASE WHEN period = 3 THEN pickup END) AS pickup_3,
       max(CASE WHEN period = 4 THEN pickup END) AS pickup_4,
       max(CASE WHEN period = 5 THEN pickup END) AS pickup_5,
       max(CASE WHEN period = 6 THEN pickup END) AS pickup_6,
       max(CASE WHEN period = 7 THEN pickup END) AS pickup_7,
       max(CASE WHEN period = 8 THEN pickup END) AS pickup_8,
       max(CASE WHEN period = 9 THEN pickup END) AS pickup_9,
       max(CASE WHEN period = 10 THEN pickup END) AS pickup_10,
       max(CASE WHEN period = 11 THEN pickup END) AS pickup_11,
       max(CASE WHEN period = 12 THEN pickup END) AS pickup_12,
       max(CASE WHEN period = 13 THEN pickup END) AS pickup_13,
       max(CASE WHEN period = 1 THEN next_pickup END) AS next_pickup_1,
       max(CASE WHEN period = 2 THEN next_pickup END) AS next_pickup_2,
       max(CASE WHEN period = 3 THEN next_pickup END) AS next_pickup_3,
       max(CASE WHEN period = 4 THEN next_pickup END) AS next_pickup_4,
       max(CASE WHEN period = 5 THEN next_pickup END) AS next_pickup_5,
       max(CASE WHEN period = 6 THEN next_pickup END) AS next_pickup_6,
       max(CASE WHEN period = 7 THEN next_pickup END) AS next_pickup_7,
       max(CASE WHEN period = 8 THEN next_pickup END) AS next_pickup_8,
       max(CASE WHEN period = 9 THEN next_pickup END) AS next_pickup_9,
       max(CASE WHEN period = 10 THEN next_pickup END) AS next_pickup_10,
       max(CASE WHEN period = 11 THEN next_pickup END) AS next_pickup_11,
       max(CASE WHEN period = 12 THEN next_pickup END) AS next_pickup_12,
       max(CASE WHEN period = 13 THEN next_pickup END) AS next_pickup_13,
       max(CASE WHEN period = 1 THEN consultation END) AS consultation_1,
       max(CASE WHEN period = 2 THEN consultation END) AS consultation_2,
       max(CASE WHEN period = 3 THEN consultation END) AS consultation_3,
       max(CASE WHEN period = 4 THEN consultation END) AS consultation_4,
       max(CASE WHEN period = 5 THEN consultation END) AS consultation_5,
       max(CASE WHEN period = 6 THEN consultation END) AS consultation_6,
       max(CASE WHEN period = 7 THEN consultation END) AS consultation_7,
       max(CASE WHEN period = 8 THEN consultation END) AS consultation_8,
       max(CASE WHEN period = 9 THEN consultation END) AS consultation_9,
       max(CASE WHEN period = 10 THEN consultation END) AS consultation_10,
       max(CASE WHEN period = 11 THEN consultation END) AS consultation_11,
       max(CASE WHEN period = 12 THEN consultation END) AS consultation_12,
       max(CASE WHEN period = 13 THEN consultation END) AS consultation_13
FROM {{activity_matrices}} GROUP BY nid, accessfilepath
