-- Catalog A: metric names in report order with form and summed field(s).
SELECT CAST(position AS INTEGER) AS position, metric, form, field FROM (VALUES
  (1, 'Accepted_Claims', 'RA', '14'),
  (2, 'Achieved_Reliability_Metrics', 'RA', '11'),
  (3, 'Claims_count', 'RA', '13'),
  (4, 'Construction_Defects_Total', 'RA', '18'),
  (5, 'Contract_Quality_Failure_Tracker', 'RA', '9'),
  (6, 'Deviation_Approvals_Count', 'RA', '9'),
  (7, 'Factory_Defects_Total', 'RA', '19'),
  (8, 'Factory_PKI_Defect_Total', 'RA', '20'),
  (9, 'False_Defects_Total', 'RA', '341'),
  (10, 'First_Pass_Accepted_Count', 'RA', '7'),
  (11, 'Manufactured_Items_Total', 'RA', '8'),
  (12, 'Mean_Time_To_Restoration', 'RA', '34'),
  (13, 'Other_Defect_Total', 'RA', '24'),
  (14, 'Presented_Product_Count', 'RA', '6'),
  (15, 'Suspension_Tracker', 'RA', '10'),
  (16, 'Target_Reliability_Metrics', 'RA', '12'),
  (17, 'Track_Defects', 'RA', '5'),
  (18, 'track_Factory_Defects', 'RA', '161'),
  (19, 'track_Usage_Defects', 'RA', '162'),
  (20, 'Unknown_Defects_Total', 'RA', '23'),
  (21, 'Usage_Defects_Total', 'RA', '22'),
  (22, 'Usage_PKI_Defect_Total', 'RA', '21'),
  (23, 'Warranty_Product', 'RA', '2'),
  (24, 'Cost_Calculator', 'OZ', '13'),
  (25, 'Post_Sale_Repair_Costs', 'OZ', '7'),
  (26, 'Contracts_Realize', 'RCP', '10'),
  (27, 'Cost_Product', 'RCP', '2'),
  (28, 'Fake_Product_Incidents_Counter', 'RCP', '131'),
  (29, 'One_Time_Restored_Count', 'RCP', '8'),
  (30, 'Product_Defect_Fatality_Monitor', 'RCP', '1'),
  (31, 'Products_Requiring_Restoration', 'RCP', '7')
) t(position, metric, form, field)
