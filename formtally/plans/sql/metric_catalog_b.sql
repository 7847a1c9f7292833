-- Catalog B: metric names in report order with form and summed field(s).
SELECT CAST(position AS INTEGER) AS position, metric, form, field FROM (VALUES
  (1, 'Claims_count', 'RA', '13'),
  (2, 'Cost_Product', 'RA', '3'),
  (3, 'Incoming_SON_Tracker', 'RA', '25'),
  (4, 'Suspension_Tracker', 'RA', '10'),
  (5, 'track_Usage_Defects', 'RA', '162'),
  (6, 'track_Factory_Defects', 'RA', '161'),
  (7, 'Track_Defects', 'RA', '162+161'),
  (8, 'Post_Sale_Repair_Costs', 'RA', '4'),
  (9, 'Accepted_Claims', 'RA', '14'),
  (10, 'Construction_Defects_Total', 'RA', '18'),
  (11, 'Factory_Defects_Total', 'RA', '19'),
  (12, 'Usage_Defects_Total', 'RA', '22'),
  (13, 'Factory_PKI_Defect_Total', 'RA', '20'),
  (14, 'Usage_PKI_Defect_Total', 'RA', '21'),
  (15, 'Unknown_Defects_Total', 'RA', '23'),
  (16, 'False_Defects_Total', 'RA', '341'),
  (17, 'Other_Defect_Total', 'RA', '24'),
  (18, 'Deviation_From_CD_TD_Total', 'RA', '9'),
  (19, 'Warranty_Product', 'RA', '2'),
  (20, 'Presented_Product_Count', 'RA', '6'),
  (21, 'First_Pass_Accepted_Count', 'RA', '7'),
  (22, 'Manufactured_Items_Total', 'RA', '8'),
  (23, 'Deviation_Approvals_Count', 'RA', '9'),
  (24, 'Target_Reliability_Metrics', 'RA', '12'),
  (25, 'Achieved_Reliability_Metrics', 'RA', '11'),
  (26, 'Mean_Time_To_Restoration', 'RA', '34'),
  (27, 'Cost_Calculator', 'OZ', '13'),
  (28, 'Product_Defect_Fatality_Monitor', 'RCP', '1'),
  (29, 'Contract_Quality_Failure_Tracker', 'RCP', '9'),
  (30, 'Fake_Product_Incidents_Counter', 'RCP', '131'),
  (31, 'Products_Requiring_Restoration', 'RCP', '8'),
  (32, 'One_Time_Restored_Count', 'RCP', '9'),
  (33, 'Contracts_Realize', 'RCP', '10')
) t(position, metric, form, field)
